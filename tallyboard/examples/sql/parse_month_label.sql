-- Every typed report month with the month that it names.
SELECT DISTINCT report_month,
    CASE WHEN report_month SIMILAR TO '[A-Za-z]{3}-[1-9][0-9]{3}'
        THEN try_strptime(report_month, '%b-%Y')::DATE
    END AS month
FROM report_requests
