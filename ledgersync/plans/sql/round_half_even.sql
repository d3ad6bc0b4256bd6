-- uses: return_value
SELECT * REPLACE (round_even(amount * 100, 0) / 100 + 0.0 AS amount) FROM return_value
