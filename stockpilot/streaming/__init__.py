"""The inventory summary kept current as ledger report files arrive."""
