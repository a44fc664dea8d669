"""Row-level tenant scope per login.

A login's restriction, when set (not NULL, not '' and not ``none``), overrides the
requested tenant. ``Todos``, ``none``, '' and NULL mean every tenant. Users are
expanded to the tenants they may see, and rows are matched by an equi-join on
the tenant, so an all-tenant user never turns into a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.operators.cmdb import ALL_TENANTS, CMDB_SHEET_TENANTS

TENANTS = list(CMDB_SHEET_TENANTS.values())
ALL_SCOPE = "*"


def effective_tenant(restriction: Column, requested: str | None) -> Column:
    overrides = restriction.isNotNull() & (restriction != "") & (restriction != "none")
    return F.when(overrides, restriction).otherwise(F.lit(requested if requested is not None else ""))


def means_all(c: Column) -> Column:
    return c.isNull() | c.isin(*ALL_TENANTS)


def user_scopes(users: DataFrame, requested: str | None = None) -> DataFrame:
    """(username, effective_client, scope_key); scope_key ``*`` means all tenants."""
    eff = effective_tenant(F.col("client_restriction"), requested)
    return users.select("username", eff.alias("effective_client")).withColumn(
        "scope_key", F.when(means_all(F.col("effective_client")), F.lit(ALL_SCOPE)).otherwise(F.col("effective_client")))


def visible_tenants(scopes: DataFrame) -> DataFrame:
    """One row per (user, tenant the user may see)."""
    tenants = F.when(F.col("scope_key") == ALL_SCOPE, F.array(*[F.lit(t) for t in TENANTS])).otherwise(
        F.array(F.col("scope_key")))
    return scopes.select("username", "effective_client", F.explode(tenants).alias("client"))


def scoped_rows(scopes: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows each user may see, joined on the tenant."""
    return visible_tenants(scopes).join(rows, "client")


def expand_scopes(full: DataFrame) -> DataFrame:
    """Each CMDB row under the all-tenant scope and under its own tenant's scope."""
    return full.select("*", F.explode(F.array(F.lit(ALL_SCOPE), F.col("client"))).alias("scope_key"))
