SELECT postal_code, count(latitude + longitude) AS n_points,
       avg(typed.latitude + 0 * typed.longitude) AS latitude,
       avg(typed.longitude + 0 * typed.latitude) AS longitude
FROM typed GROUP BY postal_code
