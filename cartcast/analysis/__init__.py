"""Ad hoc data quality and business analyses that the daily jobs do not cover."""
