"""Analysis and conversion tools for legacy ETL jobs and the models that replace them."""
