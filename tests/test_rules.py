"""Every branch of the cleaning and classification rules, on small handmade rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patchscope.functions import dates as D
from patchscope.functions import rules as R
from patchscope.functions.text import clean, contains_folded, strip


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace_and_is_idempotent(spark):
    values = [None, "\ta ", " x y\n", "\x1cz\x1f", " ", "inner  space"]
    once = one_col(spark, values, clean)
    assert once == ["", "a", "x y", "z", "", "inner  space"]
    assert one_col(spark, once, clean) == once
    assert one_col(spark, [None], strip) == [None]


@pytest.mark.parametrize("raw,want", [
    (None, "NOVO"), ("", "NOVO"), ("  ", "NOVO"), ("✅", "ENCERRADA"), (" ✅\n", "ENCERRADA"),
    ("re", "REPLANEJAR"), ("RE", "RE"), ("\U0001F504", "REPLANEJAR"), ("\U0001F504\U0001F4C5", "REPLANEJAR"),
    ("\U0001F6AB", "CANCELADA"), ("CANCELAR", "CANCELADA"), ("PROGAMADO", "PROGRAMADA"),
    ("AVALIAR\U0001F4C5", "AVALIAR"), ("NOVO\U0001F4C5", "NOVO"), ("AUTORIZAR\U0001F4C5", "AUTORIZAR"),
    ("Freezing dez", "FREEZING"), ("FREEZIN", "FREEZING"), ("Encerrada", "Encerrada"),
])
def test_change_status(spark, raw, want):
    assert one_col(spark, [raw], R.normalize_change_status) == [want]


@pytest.mark.parametrize("raw,want", [
    ("descontinuado REQ1", "Descontinuado"), ("Stopped", "Descontinuado"),
    ("SENDO DESCONTINUADO", "Sendo Descontinuado"), ("Inativo", "Inativo"), ("Em Construção", "Em Construção"),
    (None, ""), ("Ativo ", "Ativo"),
])
def test_cmdb_status(spark, raw, want):
    assert one_col(spark, [raw], R.normalize_cmdb_status) == [want]


@pytest.mark.parametrize("raw,want", [
    ("oracle", "Oracle"), ("\tORACLE  ", "Oracle"), ("Futuramente Oracle", "Oracle"),
    ("Golden Gate(necessário stop)", "Oracle"), ("MongoDB (P)", "MongoDB"), ("mongo", "MongoDB"),
    ("sqlserver", "SQL Server"), ("postgres", "PostgreSQL"), ("sqlite3", "SQLite"), ("Sim", ""),
    ("Não", ""), ("N/A", ""), ("-", ""), ("Redis", "Redis"), ("None", "None"), (None, ""),
])
def test_db_type(spark, raw, want):
    assert one_col(spark, [raw], R.normalize_db_type) == [want]


@pytest.mark.parametrize("raw,keep", [("Sim", False), ("None", False), ("none", True), ("mongo", True),
                                      ("Redis", True), ("N/A", False), ("n/a", False), (None, False), (" ", False)])
def test_database_host_filter(spark, raw, keep):
    assert one_col(spark, [raw], R.is_database_host) == [keep]


@pytest.mark.parametrize("title,squad", [
    ("Oracle Java SE Update", "DBA"), ("OpenSSL bug", "SO / Infra"), ("JavaScript Library Outdated", "SO / Infra"),
    ("Hotfix KB12345", "SO / Infra"), ("Security Fix KB123456", "Patch Manager"), ("Apache Tomcat Flaw", "Middleware"),
    ("OpenSSH Weak Cipher", "Segurança / Crypto"), ("Red Hat Kernel Update", "Patch Manager"),
    ("Remote Code Execution", "Desenvolvimento"), ("ICMP Timestamp Request", "SO / Infra"),
    ("Éjava Runtime", "SO / Infra"), (None, "SO / Infra"), ("Microsoft SQL Server TLS Issue", "DBA"),
])
def test_squad(spark, title, squad):
    assert one_col(spark, [title], R.classify_squad) == [squad]


@pytest.mark.parametrize("psu,cls", [("", None), ("19.30", "latest"), ("19.29 ", "latest"), ("19.28", "latest"),
                                     ("19.27", "outdated"), ("19.26", "outdated"), ("19.3", "critical"),
                                     ("19.9", "critical")])
def test_patch_class(spark, psu, cls):
    assert one_col(spark, [psu], R.classify_patch_level) == [cls]


@pytest.mark.parametrize("status,cls", [("", None), ("Encerrada", "encerrada"), ("Concluído", "encerrada"),
                                        ("Em andamento", "implementar"), ("REPLANEJADA", "replanejar"),
                                        ("CANCELADA", "cancelada"), ("Inativo", "ativo"), ("Aberto", "aberta"),
                                        ("NOVO", "implementar")])
def test_status_class(spark, status, cls):
    assert one_col(spark, [status], R.classify_status) == [cls]


@pytest.mark.parametrize("env,cls", [("", None), ("Produção", "prod"), ("Transacional", "prod"), ("P", "prod"),
                                     ("t", "prod"), ("Homologação", "hml"), ("h", "hml"), ("HML", "hml"),
                                     ("PRE", "dev"), ("DEV", "dev")])
def test_environment_class(spark, env, cls):
    assert one_col(spark, [env], R.classify_environment) == [cls]


def test_cmdb_health_and_family(spark):
    df = spark.createDataFrame([("Ativo", "Oracle"), ("Running", "SQL Server"), ("Descontinuado", "MongoDB"),
                                ("Em Construção", "PostgreSQL"), ("Inativo", "Redis"), ("", "")], "s string, t string")
    got = [tuple(r) for r in df.select(R.cmdb_health("s"), R.engine_family("t")).collect()]
    assert got == [("ok", "oracle"), ("ok", "sql server"), ("critical", "mongo"), ("warning", "postgres"),
                   ("default", "RE"), ("default", "DB")]


def test_tenant_prefix(spark):
    assert one_col(spark, ["GNCASORA1", "gmsdb7", "other", None], R.infer_tenant) == ["GetNet", "PagoNxt", None, None]


def test_sheet_calendar(spark):
    assert one_col(spark, ["MARÇO-25", "FEVEREIRO-26", "MARCO-25", "Março-25", "JANEIRO-2025"], D.sheet_month) == [
        3, 2, None, None, None]
    assert one_col(spark, ["DEZEMBRO-25"], D.sheet_year) == [2025]


def test_datetime_parsing_rejects_impossible_dates(spark):
    got = one_col(spark, ["2025-03-01 22:00:00", "31/02/2025", "2025-02-31 10:00:00", "TBD", " 2025-03-01 22:00:00\t",
                          None], D.parse_sheet_datetime)
    assert [str(v) if v else None for v in got] == ["2025-03-01 22:00:00", None, None, None, "2025-03-01 22:00:00", None]


def test_form_calendar_weekdays(spark):
    df = spark.createDataFrame([("2025-04-15T22:00",), ("2025-03-01T10:00",)], "v string")
    ts = D.parse_form_datetime("v")
    got = [tuple(r) for r in df.select(D.weekday_name(ts), D.month_sheet_name(ts)).collect()]
    assert got == [("Terça-feira", "ABRIL-25"), ("Sábado", "MARÇO-25")]


def test_folded_contains_is_literal_and_case_blind(spark):
    df = spark.createDataFrame([("Atualização_1",), ("ATUALIZAÇÃO%1",), (None,)], "v string")
    assert [r[0] for r in df.select(contains_folded("v", "atualIZAÇÃO")).collect()] == [True, True, False]
    assert [r[0] for r in df.select(contains_folded("v", "_1")).collect()] == [True, False, False]
