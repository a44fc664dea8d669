"""Tenant restriction rules per login, on handmade users and hosts."""

from __future__ import annotations

from patchscope.operators import scope as sp


def test_effective_tenant_and_visible_rows(spark):
    # Made-up logins for the test.
    users = spark.createDataFrame([("u_none", "none"), ("u_all", "Todos"), ("u_blank", ""), ("u_null", None),
                                   ("u_get", "GetNet"), ("u_other", "Outra")],
                                  "username string, client_restriction string")
    rows = spark.createDataFrame([("GetNet", "h1"), ("PagoNxt", "h2"), ("GetNet", "h3")], "client string, hostname string")
    scopes = {r.username: (r.effective_client, r.scope_key) for r in sp.user_scopes(users).collect()}
    assert scopes == {"u_none": ("", "*"), "u_all": ("Todos", "*"), "u_blank": ("", "*"), "u_null": ("", "*"),
                      "u_get": ("GetNet", "GetNet"), "u_other": ("Outra", "Outra")}
    seen = {}
    for r in sp.scoped_rows(sp.user_scopes(users), rows).collect():
        seen.setdefault(r.username, set()).add(r.hostname)
    assert seen == {"u_none": {"h1", "h2", "h3"}, "u_all": {"h1", "h2", "h3"}, "u_blank": {"h1", "h2", "h3"},
                    "u_null": {"h1", "h2", "h3"}, "u_get": {"h1", "h3"}}
    requested = {r.username: r.effective_client for r in sp.user_scopes(users, "PagoNxt").collect()}
    assert requested["u_none"] == "PagoNxt" and requested["u_get"] == "GetNet" and requested["u_all"] == "Todos"
