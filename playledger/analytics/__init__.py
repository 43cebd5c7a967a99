"""Warehouse audits and listening behaviour analytics."""
