"""Parse inventory listings collected from clouds into one row per resource.

Three formats arrive in ``resource_dumps.body``: CSV with a quoted header, a
JSON array of objects, and pipe-bordered tables with ``+---+`` rules.  Every
format is parsed with built-in array and regex functions over the whole body,
so parsing stays inside generated code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: a double-quoted text where '""' stands for a quote, or bare text.
# Possessive, so that long fields are read in a loop and not by recursion.
CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
CSV_LINE = rf"^(?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*+$"
CSV_CELL = rf"(?:^|,)({CSV_FIELD})"

LISTING_COLUMNS = ["dump_id", "deployment", "kind", "collected_at", "record_no", "resource_id", "name", "arch"]


def _csv_cells(line: Column) -> Column:
    cells = F.regexp_extract_all(line, F.lit(CSV_CELL), 1)
    return F.transform(
        cells,
        lambda c: F.when(c.startswith('"'), F.replace(F.substring(c, 2, F.length(c) - 2).cast("string"),
                                                      F.lit('""'), F.lit('"'))).otherwise(c))


def _table_cells(line: Column) -> Column:
    inner = F.split(line, r"\|")
    return F.transform(F.slice(inner, 2, F.size(inner) - 2), lambda c: F.trim(c))


def _field(header: Column, cells: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def _records_csv(lines: Column) -> tuple[Column, Column]:
    header = _csv_cells(F.try_element_at(lines, F.lit(1)))
    body = F.filter(F.slice(lines, 2, 1 << 30), lambda l: l != "")
    kept = F.filter(body, lambda l: l.rlike(CSV_LINE) & (F.size(_csv_cells(l)) == F.size(header)))
    return header, F.transform(kept, _csv_cells)


def _records_table(lines: Column) -> tuple[Column, Column]:
    rows = F.filter(lines, lambda l: l.startswith("|"))
    header = _table_cells(F.try_element_at(rows, F.lit(1)))
    body = F.slice(rows, 2, 1 << 30)
    kept = F.filter(body, lambda l: l.endswith("|") & (F.size(_table_cells(l)) == F.size(header)))
    return header, F.transform(kept, _table_cells)


def resource_listing_rows(dumps: DataFrame) -> DataFrame:
    """One row per listed resource of every CSV, JSON or table dump.

    Records with a cell count unlike the header's, an open quote or a table
    line without its closing '|' are dropped; a JSON body that does not parse
    gives no rows.  ``record_no`` counts kept records from 0 in file order.
    """
    d = dumps.where(F.col("kind") != "resolv_conf")
    lines = F.split(F.col("body"), "\n")

    tabular = d.where(F.col("fmt").isin("csv", "table"))
    csv_h, csv_r = _records_csv(lines)
    tab_h, tab_r = _records_table(lines)
    is_csv = F.col("fmt") == "csv"
    parsed = tabular.select(
        "dump_id", "deployment", "kind", "collected_at",
        F.when(is_csv, csv_h).otherwise(tab_h).alias("_h"),
        F.when(is_csv, csv_r).otherwise(tab_r).alias("_r"),
    ).select("dump_id", "deployment", "kind", "collected_at", "_h",
             F.posexplode("_r").alias("record_no", "_c"))

    def fields(name: str) -> Column:
        return _field(F.col("_h"), F.col("_c"), name)

    tab_rows = parsed.select(
        "dump_id", "deployment", "kind", "collected_at", "record_no",
        fields("id").alias("resource_id"),
        F.coalesce(fields("name"), fields("floating_ip_address"), fields("hypervisor_hostname")).alias("name"),
        fields("cpu_info").alias("_cpu"),
    )

    js = d.where(F.col("fmt") == "json").select(
        "dump_id", "deployment", "kind", "collected_at",
        F.posexplode_outer(F.from_json("body", "array<map<string,string>>")).alias("record_no", "_m")) \
        .where(F.col("record_no").isNotNull())
    js_rows = js.select(
        "dump_id", "deployment", "kind", "collected_at", "record_no",
        F.col("_m")["id"].alias("resource_id"),
        F.coalesce(F.col("_m")["name"], F.col("_m")["floating_ip_address"],
                   F.col("_m")["hypervisor_hostname"]).alias("name"),
        F.col("_m")["cpu_info"].alias("_cpu"),
    )
    rows = tab_rows.unionByName(js_rows)
    arch = F.when(F.col("kind") == "hypervisor", F.get_json_object("_cpu", "$.arch"))
    return rows.select("dump_id", "deployment", "kind", "collected_at",
                       F.col("record_no").cast("int").alias("record_no"), "resource_id", "name",
                       arch.alias("arch"))


def first_nameserver(dumps: DataFrame) -> DataFrame:
    """The first nameserver line of every resolver file, per dump."""
    r = dumps.where(F.col("kind") == "resolv_conf")
    lines = F.split(F.col("body"), "\n")
    first = F.try_element_at(F.filter(lines, lambda l: l.rlike("^nameserver[ \t]")), F.lit(1))
    return r.select(
        "dump_id", "deployment", F.regexp_replace("source", "^machine/", "").alias("machine"),
        F.regexp_extract(first, "^nameserver[ \t]+([^ \t]*)", 1).alias("nameserver"),
        first.isNotNull().alias("_hit"),
    ).where("_hit").drop("_hit")
