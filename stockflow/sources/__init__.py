"""Readers for the tenant tables, the tenant manifest and per-tenant JDBC extracts."""

from stockflow.sources.tables import Sources, load_sources, read_table
from stockflow.sources.tenants import load_tenant_sources, read_manifest, route_tenants

__all__ = [
    "Sources",
    "load_sources",
    "read_table",
    "load_tenant_sources",
    "read_manifest",
    "route_tenants",
]
