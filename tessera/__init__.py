"""tessera: a layered sales warehouse built from Spark DataFrame operators.

Raw extracts of a CRM and an ERP system are loaded into typed bronze tables,
cleansed into silver tables and assembled into a star schema (gold) with
reports and data-quality checks.  Every step is a DataFrame transformation,
so Catalyst plans it and the cluster runs it; nothing passes through the
Spark driver.
"""

__version__ = "0.1.0"
