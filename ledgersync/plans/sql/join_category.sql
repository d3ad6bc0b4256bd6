-- uses: join_product
SELECT category_id, * EXCLUDE (category_id) FROM join_product JOIN category USING (category_id)
