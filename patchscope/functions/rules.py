"""Cleaning and classification rules of the patching team.

Each rule is data (an ordered list or a mapping) plus one function that turns it
into a native column expression; in every list the first match wins. Callers
may pass their own rule data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchscope.functions.text import clean, col_, fold, is_blank, strip

# Change status: exact, case-sensitive rewrites of emoji, typos and markers.
CHANGE_STATUS_EXACT = {
    "✅": "ENCERRADA",
    "\U0001F504": "REPLANEJAR",
    "\U0001F504\U0001F4C5": "REPLANEJAR",
    "re": "REPLANEJAR",
    "\U0001F6AB": "CANCELADA",
    "CANCELAR": "CANCELADA",
    "PROGAMADO": "PROGRAMADA",
    "AVALIAR\U0001F4C5": "AVALIAR",
    "NOVO\U0001F4C5": "NOVO",
    "AUTORIZAR\U0001F4C5": "AUTORIZAR",
}
CHANGE_STATUS_BLANK = "NOVO"
CHANGE_STATUS_PREFIXES = [("freezin", "FREEZING")]

# Database type aliases, keyed by the lower-cased stripped value.
DB_TYPE_ALIASES = {
    "sim": "", "não": "", "nao": "", "no": "", "yes": "", "n/a": "", "-": "",
    "oracle": "Oracle", "futuramente oracle": "Oracle", "golden gate(necessário stop)": "Oracle",
    "mongodb": "MongoDB", "mongodb (read)": "MongoDB", "mongodb (s)": "MongoDB",
    "mongodb (p)": "MongoDB", "mongo": "MongoDB",
    "sql server": "SQL Server", "sqlserver": "SQL Server",
    "postgres": "PostgreSQL", "postgresql": "PostgreSQL",
    "mysql": "MySQL", "mariadb": "MariaDB", "sybase": "Sybase", "sqlite3": "SQLite",
}
# Type cells that mark a row as not describing a database host (exact text).
NOT_A_DATABASE = ["None", "N/A"]

# Squad owning a vulnerability, by whole words of the lower-cased title.
SQUAD_RULES = [
    ("DBA", r"oracle|sql server|mysql|postgresql|mongodb|mariadb|db2|sybase"),
    ("Middleware", r"weblogic|tomcat|apache|nginx|java|iis|jboss|php|nodejs"),
    ("Segurança / Crypto", r"ssh|ssl|tls|cipher|certificate|openssh|ssl/tls"),
    ("Patch Manager", r"windows update|kb[0-9]{6,}|kernel|centos|red hat|ubuntu|debian|suse"),
    ("Desenvolvimento", r"custom|application|code|script"),
]
SQUAD_DEFAULT = "SO / Infra"
ALL_SQUADS = "Todas"

# Patch level badges, by substring.
PATCH_CLASSES = [("latest", ["19.30", "19.29", "19.28"]), ("outdated", ["19.27", "19.26"])]
PATCH_CLASS_DEFAULT = "critical"
# Patch levels counted as up to date in compliance figures.
ACCEPTED_PATCH_LEVELS = ["19.28", "19.29", "19.30"]

# Change lifecycle classes, by lower-cased substring.
STATUS_CLASSES = [
    ("encerrada", ["encerrada", "conclu"]),
    ("implementar", ["implementar", "em andamento"]),
    ("replanejar", ["replanejar", "replanejada"]),
    ("cancelada", ["cancel"]),
    ("ativo", ["ativo", "ativa"]),
    ("aberta", ["aberta", "aberto"]),
]
STATUS_CLASS_DEFAULT = "implementar"

# CMDB statuses counted as active (exact text).
ACTIVE_STATUSES = ["Ativo", "Running"]
# Engine families, by substring of the lower-cased type.
ENGINE_FAMILIES = ["oracle", "sql server", "mongo", "mysql", "postgres"]

# Tenant by lower-cased hostname prefix.
TENANT_PREFIXES = [("gncas", "GetNet"), ("gms", "PagoNxt")]


def _first_match(pairs: list[tuple[Column, object]], default: Column) -> Column:
    expr = None
    for cond, value in pairs:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return default if expr is None else expr.otherwise(default)


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    flat = []
    for k, v in mapping.items():
        flat += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*flat), key)


def normalize_change_status(c: Column | str, exact: dict | None = None) -> Column:
    """Blank → NOVO; exact rewrites; ``freezin…`` prefix → FREEZING; else unchanged."""
    s = strip(col_(c))
    exact = CHANGE_STATUS_EXACT if exact is None else exact
    prefixed = _first_match([(F.lower(s).startswith(p), v) for p, v in CHANGE_STATUS_PREFIXES], s)
    return (F.when(is_blank(s), F.lit(CHANGE_STATUS_BLANK))
            .otherwise(F.coalesce(_lookup(exact, s), prefixed)))


def normalize_cmdb_status(c: Column | str) -> Column:
    """Fold the variants of decommissioned; blank → ''."""
    s = clean(c)
    low = F.lower(s)
    return (F.when(s == "", F.lit(""))
            .when(low.startswith("descontinuado"), F.lit("Descontinuado"))
            .when(low == "sendo descontinuado", F.lit("Sendo Descontinuado"))
            .when(low.startswith("stopped"), F.lit("Descontinuado"))
            .otherwise(s))


def normalize_db_type(c: Column | str, aliases: dict | None = None) -> Column:
    """Map aliases to engine names and junk answers to ''; anything else unchanged."""
    s = clean(c)
    return F.coalesce(_lookup(DB_TYPE_ALIASES if aliases is None else aliases, F.lower(s)), s)


def is_database_host(type_cell: Column | str) -> Column:
    """A CMDB row describes a database host when its type survives normalisation."""
    s = clean(type_cell)
    return (s != "") & ~s.isin(*NOT_A_DATABASE) & (normalize_db_type(s) != "")


def classify_squad(title: Column | str, rules: list | None = None) -> Column:
    """Squad of a vulnerability title by the first whole-word rule it matches."""
    t = F.lower(F.coalesce(col_(title), F.lit("")))
    pairs = [(t.rlike(rf"(?U)\b({words})\b"), squad) for squad, words in (rules or SQUAD_RULES)]
    return _first_match(pairs, F.lit(SQUAD_DEFAULT))


def classify_patch_level(psu: Column | str) -> Column:
    p = col_(psu)
    pairs = [(contains_any(p, subs), cls) for cls, subs in PATCH_CLASSES]
    return F.when(is_blank(p), F.lit(None).cast("string")).otherwise(
        _first_match(pairs, F.lit(PATCH_CLASS_DEFAULT)))


def contains_any(c: Column, subs: list[str]) -> Column:
    expr = F.lit(False)
    for s in subs:
        expr = expr | c.contains(s)
    return expr


def is_accepted_patch(psu: Column | str, levels: list[str] | None = None) -> Column:
    return contains_any(col_(psu), levels or ACCEPTED_PATCH_LEVELS)


def classify_status(status: Column | str) -> Column:
    s = F.lower(col_(status))
    pairs = [(contains_any(s, subs), cls) for cls, subs in STATUS_CLASSES]
    return F.when(is_blank(status), F.lit(None).cast("string")).otherwise(
        _first_match(pairs, F.lit(STATUS_CLASS_DEFAULT)))


def classify_environment(env: Column | str) -> Column:
    e = F.lower(col_(env))
    return (F.when(is_blank(e), F.lit(None).cast("string"))
            .when(e.startswith("prod") | e.startswith("trans") | e.isin("p", "t"), F.lit("prod"))
            .when(e.startswith("hom") | e.isin("h", "hml"), F.lit("hml"))
            .otherwise(F.lit("dev")))


def cmdb_health(status: Column | str) -> Column:
    s = F.coalesce(col_(status), F.lit(""))
    return (F.when(s.isin(*ACTIVE_STATUSES), F.lit("ok"))
            .when(s.contains("Descontinuado"), F.lit("critical"))
            .when(s.contains("Construção"), F.lit("warning"))
            .otherwise(F.lit("default")))


def engine_family(db_type: Column | str) -> Column:
    t = F.coalesce(col_(db_type), F.lit(""))
    low = F.lower(t)
    pairs = [(low.contains(w), w) for w in ENGINE_FAMILIES]
    fallback = F.when(t == "", F.lit("DB")).otherwise(F.upper(F.substring(t, 1, 2)))
    return _first_match(pairs, fallback)


def infer_tenant(hostname: Column | str) -> Column:
    h = F.lower(col_(hostname))
    return _first_match([(h.startswith(p), t) for p, t in TENANT_PREFIXES], F.lit(None).cast("string"))


def is_active_status(status: Column | str) -> Column:
    return col_(status).isin(*ACTIVE_STATUSES)


def fold_contains_closed(status: Column | str) -> Column:
    return fold(status).contains("encerrada")
