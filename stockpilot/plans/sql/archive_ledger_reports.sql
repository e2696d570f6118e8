-- archive_ledger_reports: expected result in DuckDB SQL over the input tables (views named after the tables).
SELECT * FROM ledger_entries
QUALIFY report_id = max(report_id) OVER (PARTITION BY ledger_date, asin, location, disposition)
