"""Durable storage for intermediate results and for tables that change between runs."""
