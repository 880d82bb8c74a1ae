SELECT strftime(min(review_ts), '%Y/%m/%d %H:%M:%S') AS first_review,
       strftime(max(review_ts), '%Y/%m/%d %H:%M:%S') AS last_review
FROM decoded
