-- uses: judged_lines
SELECT count(*) AS initial_rows,
    count(*) FILTER (NOT complete) AS removed_nulls,
    count(*) FILTER (complete) AS after_nulls,
    count(*) FILTER (complete AND NOT clean) AS removed_not_positive,
    count(*) FILTER (clean) AS final_rows,
    count(*) FILTER (clean AND sold_at IS NULL) AS unreadable_dates
FROM judged_lines
