-- Whether the arms are alike in segment, operating system and acquisition channel.
WITH counts AS (
    SELECT trait, value, count(*) FILTER (variant = 'control') AS control_users,
           count(*) FILTER (variant = 'treatment') AS treatment_users
    FROM (
        SELECT variant, unnest(['segment', 'os', 'channel']) AS trait,
               unnest([segment, os, channel]) AS value
        FROM (${ab_clean_assignments}) LEFT JOIN user_profiles USING (user_id)
        WHERE variant IN ('control', 'treatment')
    )
    GROUP BY 1, 2
), shares AS (
    SELECT *, control_users / nullif(sum(control_users) OVER (PARTITION BY trait), 0)
               AS control_share,
           treatment_users / nullif(sum(treatment_users) OVER (PARTITION BY trait), 0)
               AS treatment_share
    FROM counts
)
SELECT *, (treatment_share - control_share) / nullif(sqrt(
              (control_share * (1 - control_share) + treatment_share * (1 - treatment_share)) / 2
          ), 0) AS standardised_difference,
       abs(standardised_difference) > 0.1 AS is_imbalanced
FROM shares
