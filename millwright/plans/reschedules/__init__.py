"""ETL from work-order history to the reschedule star schema: extraction, reason imputation, loading and auditing."""
