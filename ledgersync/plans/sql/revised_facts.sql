-- The facts of the revised source.
-- uses: revised_sale_header as sale_header, revised_sale_line as sale_line
-- uses: revised_sale_price as sale_price, revised_movement as movement
-- uses: ledger_facts
SELECT * FROM ledger_facts
