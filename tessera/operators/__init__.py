"""DataFrame -> DataFrame operators, parameterised by column names.

They know no table names; the warehouse plans in ``tessera.plans`` compose
them.
"""
