"""The library's named queries, as the tests call them."""

from docketflow.plans.catalog import all_queries

QUERIES = all_queries()
