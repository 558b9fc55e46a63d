-- For each column of the table that follows, a struct of its counts under the column's own name.
SELECT {'rows': count(*), 'known': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*))}
           AS "\0"
