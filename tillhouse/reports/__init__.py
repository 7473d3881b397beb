"""Dashboards and analyses built on the warehouse.

Reports take `Tables`, so they run on either a stored `Warehouse` or a `Preview` of the sources. They read silver
and gold tables, and use bronze for data that silver omits: individual line items and the shop's source foreign keys.
"""
