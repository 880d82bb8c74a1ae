SELECT business_id, reviews.* EXCLUDE (business_id), businesses.* EXCLUDE (business_id)
FROM reviews JOIN businesses USING (business_id)
