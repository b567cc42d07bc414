"""The sales warehouse: silver cleansing, gold star schema, reports, checks and loads."""
