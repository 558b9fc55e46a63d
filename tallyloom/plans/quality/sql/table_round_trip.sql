-- Export the bookings as Parquet, CSV and JSON Lines, and read all three back.
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM bookings
