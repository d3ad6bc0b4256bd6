-- uses: return_value
SELECT * REPLACE (0.0 - amount AS amount) FROM return_value
