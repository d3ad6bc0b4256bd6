-- uses: ledger_export
SELECT * FROM ledger_export
