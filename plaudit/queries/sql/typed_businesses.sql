SELECT t.*, (list_count([b.latitude, b.longitude, b.stars, b.review_count])
             - list_count([t.latitude, t.longitude, t.stars, t.review_count]))::INT AS n_bad_values
FROM typed t JOIN businesses b USING (business_id)
