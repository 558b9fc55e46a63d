-- The room type reserved against the one given, to show how often guests are moved.
SELECT room_reserved,
       count(*) FILTER (room_assigned = 'A') AS assigned_a,
       count(*) FILTER (room_assigned = 'B') AS assigned_b,
       count(*) FILTER (room_assigned = 'C') AS assigned_c,
       count(*) FILTER (room_assigned = 'D') AS assigned_d,
       count(*) FILTER (room_assigned = 'E') AS assigned_e,
       count(*) FILTER (room_assigned = 'S') AS assigned_s,
       count(*) FILTER (room_assigned NOT IN ('A', 'B', 'C', 'D', 'E', 'S')) AS assigned_other,
       count(*) FILTER (room_assigned IS NULL) AS unassigned
FROM bookings
GROUP BY 1
