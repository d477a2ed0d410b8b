"""DataFrame -> DataFrame building blocks of the KPI and order jobs."""
