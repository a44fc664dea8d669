"""xlsx/xlsm workbooks → one row per sheet row with cell texts and kinds.

Workbooks are read with Spark's ``binaryFile`` source and decoded on the
executors by ``mapInArrow``; a zip archive cannot be split, so parallelism is
one task per workbook. Only the wanted sheets are decoded. Output rows follow
the raw-row schema ``file, sheet, row_no, cells, kinds`` used by every loader,
with every row padded to the sheet's width. Kinds: ``s`` text, ``n`` number,
``b`` boolean, ``d`` date-time, ``t`` time of day, ``e`` error; NULL when empty.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ROW_SCHEMA = "file string, sheet string, row_no bigint, cells array<string>, kinds array<string>"
ARROW_SCHEMA = pa.schema([("file", pa.string()), ("sheet", pa.string()), ("row_no", pa.int64()),
                          ("cells", pa.list_(pa.string())), ("kinds", pa.list_(pa.string()))])
NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 18)) | {22}
BUILTIN_TIME_FORMATS = set(range(18, 22)) | {45, 46, 47}
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
INTEGER = re.compile(r"^-?[0-9]+$")
BATCH_ROWS = 4096


def _unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(elem) -> str:
    """The item's own text, or its rich-text runs concatenated; phonetic runs are left out."""
    parts = []
    own = elem.find(NS_MAIN + "t")
    if own is not None and own.text:
        parts.append(own.text)
    for run in elem.findall(NS_MAIN + "r"):
        t = run.find(NS_MAIN + "t")
        if t is not None and t.text:
            parts.append(t.text)
    return "".join(parts)


def _format_kind(code: str) -> str | None:
    """``d`` or ``t`` when a custom number format shows a date or a time."""
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    if any(ch in bare for ch in "yd") or ("m" in bare and "h" not in bare and "s" not in bare):
        return "d"
    if "h" in bare or "s" in bare:
        return "t"
    return None


def _styles(zf: zipfile.ZipFile) -> list[str | None]:
    """Per cell style index, ``d``/``t`` for date and time formats, else None."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return []
    custom = {}
    fmts = root.find(NS_MAIN + "numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = _format_kind(f.get("formatCode", ""))
    kinds = []
    xfs = root.find(NS_MAIN + "cellXfs")
    for xf in (xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in custom:
            kinds.append(custom[fid])
        elif fid in BUILTIN_DATE_FORMATS:
            kinds.append("d")
        elif fid in BUILTIN_TIME_FORMATS:
            kinds.append("t")
        else:
            kinds.append(None)
    return kinds


def _number_text(v: str) -> str:
    if INTEGER.match(v):
        return str(int(v))
    f = float(v)
    return repr(f)


def _serial_to_datetime(serial: float, date1904: bool) -> dt.datetime:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    return base + dt.timedelta(days=serial)


def _render(kind: str, raw: str, date1904: bool) -> str:
    if kind == "d":
        t = _serial_to_datetime(float(raw), date1904)
        return t.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    if kind == "t":
        t = _serial_to_datetime(float(raw), date1904)
        return t.strftime("%H:%M:%S")
    if kind == "n":
        return _number_text(raw)
    return raw


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(NS_PKG_REL + "Relationship")}
    out = []
    for s in wb.iter(NS_MAIN + "sheet"):
        target = targets[s.get(NS_REL + "id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def _date1904(zf: zipfile.ZipFile) -> bool:
    pr = ET.fromstring(zf.read("xl/workbook.xml")).find(NS_MAIN + "workbookPr")
    return pr is not None and pr.get("date1904", "0") in ("1", "true")


def decode_workbook(name: str, content: bytes, sheets: set[str] | None = None):
    """Yield (file, sheet, row_no, cells, kinds) for every row of the wanted sheets."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    try:
        shared = [_unescape(_text_of(si)) for si in ET.fromstring(zf.read("xl/sharedStrings.xml"))]
    except KeyError:
        shared = []
    styles = _styles(zf)
    date1904 = _date1904(zf)
    for sheet, path in _sheet_paths(zf):
        if sheets is not None and sheet not in sheets:
            continue
        rows, width, declared = [], 0, False
        with zf.open(path) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag == NS_MAIN + "dimension":
                    ref = elem.get("ref", "A1").split(":")[-1]
                    width, declared = max(width, _column_index(ref) + 1), True
                elif elem.tag == NS_MAIN + "row":
                    row_no, values, kinds = _read_row(elem, shared, styles, date1904)
                    elem.clear()
                    if declared:
                        # The sheet states its width up front: rows stream out without buffering.
                        w = max(width, max(values, default=-1) + 1)
                        yield (name, sheet, row_no, [values.get(i) for i in range(w)], [kinds.get(i) for i in range(w)])
                    else:
                        rows.append((row_no, values, kinds))
                        width = max(width, max(values, default=-1) + 1)
        for row_no, values, kinds in rows:
            yield (name, sheet, row_no, [values.get(i) for i in range(width)], [kinds.get(i) for i in range(width)])


def _read_row(elem, shared, styles, date1904):
    """(row_no, {position: text}, {position: kind}) of one ``<row>`` element."""
    values, kinds = {}, {}
    for c in elem.iter(NS_MAIN + "c"):
        col = _column_index(c.get("r"))
        t = c.get("t", "n")
        v = c.find(NS_MAIN + "v")
        raw = v.text if v is not None else None
        if t == "inlineStr":
            is_ = c.find(NS_MAIN + "is")
            text, kind = (_unescape(_text_of(is_)) if is_ is not None else None), "s"
        elif raw is None:
            continue
        elif t == "s":
            text, kind = shared[int(raw)], "s"
        elif t == "str":
            text, kind = _unescape(raw), "s"
        elif t == "b":
            text, kind = ("TRUE" if raw == "1" else "FALSE"), "b"
        elif t == "e":
            text, kind = raw, "e"
        elif t == "d":
            text, kind = raw.replace("T", " "), "d"
        else:
            style = int(c.get("s", "0"))
            kind = (styles[style] if style < len(styles) else None) or "n"
            text = _render(kind, raw, date1904)
        if text is None:
            continue
        values[col], kinds[col] = text, kind
    return int(elem.get("r")), values, kinds


def _decode_batches(sheets: set[str] | None):
    def run(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            buf = []
            for path, content in zip(paths, contents):
                for row in decode_workbook(posixpath.basename(path), content, sheets):
                    buf.append(row)
                    if len(buf) >= BATCH_ROWS:
                        yield _to_batch(buf)
                        buf = []
            if buf:
                yield _to_batch(buf)
    return run


def _to_batch(rows) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_SCHEMA)],
                                      schema=ARROW_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, sheets: list[str] | None = None) -> DataFrame:
    """Decode every ``*.xlsx``/``*.xlsm`` workbook under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xls[xm]")
             .option("recursiveFileLookup", "true").load(folder))
    # Files are never split; each partition holds whole workbooks, so no shuffle is needed.
    files = files.select("path", "content")
    wanted = set(sheets) if sheets else None
    return files.mapInArrow(_decode_batches(wanted), ROW_SCHEMA)
