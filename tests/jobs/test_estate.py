"""Compare the estate jobs with per-file reference results on generated and edge-case job files."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lendflow.estate import (
    access,
    complexity,
    declarations,
    dependencies,
    expressions,
    listings,
)
from lendflow.estate.conversion import ConversionRules, check_conversion_coverage
from lendflow.estate.faults import find_job_faults
from lendflow.estate.impact import analyze_job_impact
from lendflow.estate.inventory import job_inventory
from lendflow.estate.lineage import trace_column_lineage
from lendflow.estate.report_lineage import trace_estate_column_lineage
from lendflow.estate.similarity import find_similar_jobs
from lendflow.estate.waves import build_migration_plan, compute_migration_waves
from lendflow.sources.catalog import JOB_DOCUMENTS
from tests.support import brute_force, plain_estate
from tests.support.broadcasts import record_planned_broadcasts
from tests.support.job_files import (
    columns,
    build_xml_element,
    flow,
    build_job_file,
    build_mapping_xml,
    build_etl_job_file,
    node,
)
from tests.support.plain_estate import JobFile
from tests.support.tables import (
    assert_same_rows,
    read_records,
    collect_rows,
    write_table,
)


@pytest.fixture(scope="module")
def files(source) -> list[JobFile]:
    return plain_estate.well_formed(read_records(source, "job_documents"))


def enumerate_children(parent, tag):
    return enumerate(parent.iterfind(tag), 1)


def with_counts(pairs: set[tuple], min_count: int) -> list[tuple]:
    counts = Counter(name for name, _ in pairs)
    return [
        (name, job, counts[name]) for name, job in pairs if counts[name] >= min_count
    ]


def points(text: str) -> int:
    def contains_any(*tokens: str) -> bool:
        return any(token in text for token in tokens)

    return sum(
        [
            (contains_any("?") and contains_any(":")) * (5 + 3 * text.count("?")),
            3
            * (
                contains_any(".replaceAll(", ".replace(")
                + contains_any(".contains(", ".matches(")
                + contains_any("Math.")
            ),
            2
            * (
                contains_any(".substring(")
                + contains_any("Integer.parseInt", "(int)", "(double)")
            ),
            2 * len(re.findall(r"&&|\|\|", text)),
            4 * bool(re.search(r"(?a)[A-Z][a-zA-Z]+\.\w+\(", text)),
            max(0, len(text) // 80 - 1),
        ]
    )


def mapper_points(file: JobFile) -> list[int]:
    return [
        points(text) for mapper in file.mappers for _, _, text in mapper.expressions
    ]


def factors(file: JobFile) -> list[tuple[int, str | None]]:
    """Return the score and reason for each complexity factor that applies to a job file."""
    node_count = len(file.nodes)
    connection_count = len(file.connections)
    mapper_score = sum(mapper_points(file))
    custom_routines = file.custom_routines
    parameter_count = len(file.parameters)
    output_counts = [
        len(m.xml.findall("metadata[@connector='FLOW']")) for m in file.mappers
    ]
    join_input_counts = [
        len(file.entering(m, "source"))
        for m in file.mappers
        if any(
            output == "__var__" or re.search("row[23]", text)
            for output, _, text in m.expressions
        )
    ]
    databases = sorted({n["DB_VERSION"] for n in file.nodes} - {None, ""})
    candidates = [
        (node_count > 4, 10, f"{node_count} components"),
        (connection_count > 3, 10, f"{connection_count} connections (multi-flow)"),
        (mapper_score > 30, 25, f"Complex tMap expressions (score={mapper_score})"),
        (
            30 >= mapper_score > 15,
            15,
            f"Moderate tMap expressions (score={mapper_score})",
        ),
        *(
            (n > 1, 15, f"tMap has {n} output flows (split/reject)")
            for n in output_counts
        ),
        *(
            (n > 1, 10 * n - 10, f"tMap joins {n} input sources")
            for n in join_input_counts
        ),
        (
            custom_routines,
            8 * len(custom_routines),
            "Custom routines: " + ", ".join(custom_routines),
        ),
        (parameter_count > 5, 5, f"{parameter_count} context parameters"),
        *(
            (n.kind == "tDBRow", 10, "Uses tDBRow (dynamic SQL execution)")
            for n in file.nodes
        ),
        (databases[1:], 10, "Cross-database: " + ", ".join(databases)),
        (node_count in (3, 4), 5, None),
        (15 >= mapper_score > 0, 5, None),
    ]
    return [(score, reason) for applies, score, reason in candidates if applies]


def rate_complexity(file: JobFile) -> tuple[int, str, float]:
    score = sum(factor_score for factor_score, _ in factors(file))
    if score >= 60:
        return score, "COMPLEX", 0.3 * score + 4
    if score >= 30:
        return score, "MODERATE", 0.2 * score + 2
    return score, "STRAIGHTFORWARD", 0.1 * score + 1


def test_inventory_counts(spark, source, files):
    expected = [
        (f.path, f.job_id, f.domain, f.name)
        + tuple(map(len, (f.nodes, f.connections, f.parameters, f.routines)))
        + (len(f.xml.findall("node/metadata/column")), len(f.texts))
        for f in files
    ]
    assert_same_rows(job_inventory(spark, source), expected)


def test_components(spark, source, files):
    expected = [
        (f.path, n.number, n.kind, n["UNIQUE_NAME"] or "", n.unquoted("LABEL"))
        + (n["QUERY"], n["TABLE"], n["FILENAME"], n["DATA_ACTION"], n["DB_VERSION"])
        for f in files
        for n in f.nodes
    ]
    assert_same_rows(listings.list_job_components(spark, source), expected)


def test_columns(spark, source, files):
    expected = [
        (f.path, n.number, schema_no, column_no)
        + (schema.get("connector", ""), schema.get("name", ""))
        + tuple(map(c.get, ("name", "type", "length")))
        + (c.get("nullable") == "true", c.get("key") == "true", c.get("sourceType", ""))
        for f in files
        for n in f.nodes
        for schema_no, schema in enumerate_children(n.xml, "metadata")
        for column_no, c in enumerate_children(schema, "column")
    ]
    assert_same_rows(listings.list_job_columns(spark, source), expected)


def test_connections(spark, source, files):
    expected = [
        (
            f.path,
            connection_no,
            *map(c.get, ("source", "target", "label")),
            c.get("connectorName", "FLOW"),
        )
        for f in files
        for connection_no, c in enumerate(f.connections, 1)
    ]
    assert_same_rows(listings.list_job_connections(spark, source), expected)


def test_parameters(spark, source, files):
    expected = [
        (
            f.path,
            context_no,
            parameter_no,
            context.get("name", "Default"),
            p.get("name"),
            p.get("type"),
        )
        + (
            None if p.get("type") == "id_Password" else p.get("value", ""),
            p.get("comment", ""),
        )
        for f in files
        for context_no, context in enumerate_children(f.xml, "context")
        for parameter_no, p in enumerate_children(context, "contextParameter")
    ]
    assert_same_rows(listings.list_job_parameters(spark, source), expected)


def test_routines(spark, source, files):
    expected = [
        (f.path, routine_no, name)
        for f in files
        for routine_no, name in enumerate(f.routines, 1)
    ]
    assert_same_rows(listings.list_job_routines(spark, source), expected)


def test_component_distribution(spark, source, files):
    counts = Counter(n.kind for f in files for n in f.nodes)
    ranked = enumerate(sorted(counts, key=lambda kind: (-counts[kind], kind)), 1)
    expected = [(kind, counts[kind], rank) for rank, kind in ranked]
    assert_same_rows(listings.component_distribution(spark, source), expected)


def test_expression_scores(spark, source, files):
    assert [points(t) for t in ("row1.X", "a ? b : c", "Math.abs(x)")] == [0, 8, 7]
    expected = [
        (f.path, n.number, expression_no, *entry, points(entry[2]))
        for f in files
        for n in f.nodes
        for expression_no, entry in enumerate(n.expressions, 1)
    ]
    assert_same_rows(expressions.score_expressions(spark, source), expected)


@pytest.mark.parametrize("top", [50, 100_000])
def test_expression_hotspots(spark, source, files, top):
    ranked = sorted(
        (
            0 if "?" in text else (len(text) <= 100) + (len(text) <= 50),
            f.path,
            m.number,
            expression_no,
        )
        + (f.job_id, column, text)
        for f in files
        for m in f.mappers
        for expression_no, (output, column, text) in enumerate(m.expressions)
        if output != "__var__"
    )
    expected = [
        (rank, path, *rest, ("High", "Medium", "Low")[grade])
        for rank, (grade, path, _, _, *rest) in enumerate(ranked[:top], 1)
    ]
    assert_same_rows(
        expressions.find_expression_hotspots(spark, source, top=top), expected
    )


def test_complexity(spark, source, files):
    expected = [
        (
            f.path,
            f.job_id,
            *rate_complexity(f),
            len(mapper_points(f)),
            sum(mapper_points(f)),
        )
        for f in files
    ]
    assert_same_rows(complexity.report_job_complexity(spark, source), expected)


def test_complexity_reasons(spark, source, files):
    expected = [
        (f.path, reason_no, reason)
        for f in files
        for reason_no, reason in enumerate(
            (reason for _, reason in factors(f) if reason), 1
        )
    ]
    assert_same_rows(complexity.list_complexity_reasons(spark, source), expected)


def test_complexity_of_worked_examples(spark, tmp_path):
    def build_routines_xml(*names):
        return build_xml_element(
            "parameters",
            *(build_xml_element("routinesParameter", name=n) for n in names),
        )

    conditional_mapping = build_mapping_xml({"out": {"x": "row2.a" + " ? 1 : b" * 14}})
    documents = [
        build_job_file(
            "d/a.item",
            node("tDBInput"),
            node("tDBOutput"),
            build_routines_xml("Numeric", "Own"),
        ),
        build_job_file(
            "d/b.item",
            node("x", DB_VERSION="1"),
            node("y"),
            node("tDBRow", DB_VERSION="2"),
        ),
        build_job_file(
            "d/c.item",
            *[node("x")] * 4,
            node("tMap", conditional_mapping, UNIQUE_NAME="m"),
            *(flow(source, "m", "row") for source in "pqrr"),
            build_routines_xml("One", "Two"),
        ),
    ]
    scored_df = complexity.report_job_complexity(
        spark, write_table(tmp_path, JOB_DOCUMENTS, documents)
    )
    assert_same_rows(
        scored_df.select("complexity_score", "tier", "effort_hours"),
        [
            (8, "STRAIGHTFORWARD", 1.8),
            (25, "STRAIGHTFORWARD", 3.5),
            (81, "COMPLEX", 28.3),
        ],
    )


def test_tiers_by_domain(spark, source, files):
    counts = Counter((f.domain, rate_complexity(f)[1]) for f in files)
    expected = {
        (d, *(counts[d, tier] for tier in complexity.TIERS.labels)) for d, _ in counts
    }
    assert_same_rows(complexity.count_tiers_by_domain(spark, source), expected)


def test_table_access(spark, source, files):
    assert_same_rows(access.table_access(spark, source), plain_estate.accesses(files))


def test_tables_referenced(spark, source, files):
    counts = Counter(
        (table, access_type) for _, table, access_type in plain_estate.accesses(files)
    )
    access_counts = {
        (table, counts[table, "READ"], counts[table, "WRITE"]) for table, _ in counts
    }
    roles = {
        (True, True): "INTERMEDIATE",
        (True, False): "SOURCE",
        (False, True): "SINK",
    }
    expected = [(table, r, w, roles[r > 0, w > 0]) for table, r, w in access_counts]
    assert_same_rows(access.list_referenced_tables(spark, source), expected)


def test_dependencies(spark, source, files):
    expected = [(*edge, "produces_for") for edge in plain_estate.dependencies(files)]
    assert_same_rows(dependencies.job_dependencies(spark, source), expected)


def test_impact(spark, source, files):
    edges = [edge[:2] for edge in plain_estate.dependencies(files)]
    expected = brute_force.compute_impacts({f.job_id for f in files}, edges)
    assert_same_rows(analyze_job_impact(spark, source, block_size=16), expected)


def test_impact_on_long_chain_does_not_materialize_all_pairs(spark, tmp_path, scratch):
    chain = [
        build_etl_job_file(f"d/{i}.item", [f"T{i}"], [f"T{i + 1}"]) for i in range(1000)
    ]
    impact_df = analyze_job_impact(spark, write_table(tmp_path, JOB_DOCUMENTS, chain))
    downstream_counts = {f"d/{i}": 999 - i for i in range(1000)}
    assert_same_rows(
        impact_df,
        [(job, min(n, 1), n, min(n, 1), n) for job, n in downstream_counts.items()],
    )
    scratch_dfs = [spark.read.parquet(str(folder)) for folder in scratch.iterdir()]
    assert max(df.count() for df in scratch_dfs) < 50_000


def test_conversion_coverage(spark, source, files):
    def is_covered(component) -> bool:
        if component.kind == "tDBInput":
            return bool(component.unquoted("QUERY") or component.unquoted("TABLE"))
        if component.kind == "tDBOutput":
            return component["DATA_ACTION"] in ("INSERT", "DELETE")
        return component.kind in rules.components

    rules = ConversionRules(actions=["INSERT", "DELETE"])
    expected = []
    for f in files:
        unsupported_types = [n.kind for n in f.nodes if not is_covered(n)]
        unsupported_routines = set(f.custom_routines) - set(rules.routines)
        counts = len(f.nodes) - len(unsupported_types), len(unsupported_types)
        name_lists = ",".join(sorted(set(unsupported_types))), ",".join(
            sorted(unsupported_routines)
        )
        expected.append(
            (
                f.path,
                f.job_id,
                *counts,
                *name_lists,
                not unsupported_types and not unsupported_routines,
            )
        )
    assert_same_rows(check_conversion_coverage(spark, source, rules=rules), expected)


def test_migration_waves(spark, source, files):
    edges = [edge[:2] for edge in plain_estate.dependencies(files)]
    expected = brute_force.compute_waves({f.job_id for f in files}, edges)
    assert_same_rows(compute_migration_waves(spark, source), expected)


def test_migration_plan(spark, tmp_path):
    documents = [
        build_etl_job_file("d/a_0.1.item", [], ["A"]),
        build_etl_job_file("d/a_0.2.item", [], ["A"]),
        build_etl_job_file("d/b_0.1.item", ["A", "C"], ["B"]),
        build_etl_job_file("d/c_0.1.item", ["B"], ["C"]),
    ]
    plan_df = build_migration_plan(
        spark, write_table(tmp_path, JOB_DOCUMENTS, documents)
    )
    assert_same_rows(
        plan_df, [(1, 1, 1, 2, 0, 0, 2.0, 1.0), (2, 2, 2, 2, 0, 0, 2.5, 1.3)]
    )


def test_faults(spark, source, files):
    expected = set()
    for f in files:
        name_counts = Counter(n["UNIQUE_NAME"] or "" for n in f.nodes)
        endpoints = {
            c.get(attr) for c in f.connections for attr in ("source", "target")
        }
        undefined_variables = {
            name
            for n in f.nodes
            for _, _, text in n.expressions
            for name in re.findall(r"(?a)\bVar\.(\w+)", text)
            if ("__var__", name) not in (entry[:2] for entry in n.expressions)
        }
        faults = {
            "REPEATED_NODE_NAME": {
                name for name in name_counts if name_counts[name] > 1
            },
            "UNKNOWN_NODE": endpoints - set(name_counts),
            "UNCONNECTED_NODE": set(name_counts) - endpoints if f.nodes[1:] else (),
            "UNKNOWN_VARIABLE": undefined_variables,
        }
        expected |= {
            (f.path, fault, name) for fault in faults for name in faults[fault]
        }
    assert len({fault for _, fault, _ in expected}) == 4
    assert_same_rows(find_job_faults(spark, source), expected)


def test_shared_parameters(spark, source, files):
    declared = {
        (name, f.job_id) for f in files for name in f.parameters if name is not None
    }
    assert_same_rows(
        declarations.shared_parameters(spark, source), with_counts(declared, 2)
    )


def test_routine_usage(spark, source, files):
    declared = {(name, f.job_id) for f in files for name in f.custom_routines}
    assert_same_rows(
        declarations.routine_usage(spark, source), with_counts(declared, 1)
    )


def test_unused_parameters(spark, source, files):
    def is_used(name: str, file: JobFile) -> bool:
        values = (
            v
            for n in file.nodes
            for element in n.xml.iter()
            for v in element.attrib.values()
        )
        return any(
            re.search(rf"(?a)context\.{re.escape(name)}(?!\w)", value)
            for value in values
        )

    expected = [
        (f.path, name, count)
        for f in files
        for name, count in Counter(f.parameters).items()
        if name and not is_used(name, f)
    ]
    assert_same_rows(declarations.find_unused_parameters(spark, source), expected)


def test_schema_conflicts(spark, source, files):
    declared = defaultdict(list)
    for file, n in ((f, n) for f in files for n in f.nodes if n.unquoted("TABLE")):
        for column in n.xml.iterfind("metadata[@connector='FLOW']/column[@name]"):
            data_type = column.get("type", "")
            length = column.get("length", "")
            column_key = (
                plain_estate.normalize_table_name(n.unquoted("TABLE")),
                column.get("name").upper(),
            )
            declared[column_key].append(
                (f"{data_type}({length})", file.job_id, data_type)
            )
    distinct = {
        column_key: [set(values) for values in zip(*entries)]
        for column_key, entries in declared.items()
    }
    expected = [
        (*column_key, ",".join(sorted(definitions)), len(jobs), len(data_types) > 1)
        for column_key, (definitions, jobs, data_types) in distinct.items()
        if len(definitions) > 1
    ]
    assert_same_rows(declarations.find_schema_conflicts(spark, source), expected)


def test_column_lineage(spark, source, files):
    def extract_references(text: str) -> list[tuple[str, str]]:
        return re.findall(r"(?a)\b(?=(\w+)\.(\w+))", text)

    expected = []
    for file, mapper in ((f, m) for f in files for m in f.mappers):
        entries = list(enumerate(mapper.expressions, 1))
        distances = brute_force.compute_all_pairs_distances(
            (
                ("Var", column) if output == "__var__" else (expression_no, None),
                reference,
            )
            for expression_no, (output, column, text) in entries
            for reference in extract_references(text)
        )
        expected += [
            (
                file.path,
                mapper.number,
                expression_no,
                output,
                column,
                *reference,
                hops - 1,
            )
            for expression_no, (output, column, _) in entries
            for reference, hops in distances.get((expression_no, None), {}).items()
            if reference[0] in file.entering(mapper, "label")
        ]
    assert max(row[-1] for row in expected) >= 3
    assert_same_rows(trace_column_lineage(spark, source), expected)


def test_similar_jobs(spark, source, files):
    expected = []
    for a, b in combinations(sorted(files, key=lambda f: f.path), 2):
        intersection = set(a.texts) & set(b.texts)
        union = set(a.texts) | set(b.texts)
        if (
            intersection
            and a.job_id != b.job_id
            and 5 * len(intersection) >= 4 * len(union)
        ):
            expected.append(
                (a.path, b.path, len(intersection), len(intersection) / len(union))
            )
    assert {0.8, 1.0} <= {row[-1] for row in expected}
    assert_same_rows(find_similar_jobs(spark, source), expected)


def test_lineage_traverses_jobs_sql_mappers_and_cycles(spark, tmp_path):
    query = """"SELECT l.id, NVL(l.amount, 0) + r.fee AS total, 'x, y' note, region
        FROM core.loans l LEFT JOIN rates AS r ON l.id = r.id WHERE l.day > " + context.day"""
    documents = [
        build_job_file(
            "d/stage.item",
            node(
                "tDBInput",
                columns("ID", "TOTAL", "NOTE", "AREA"),
                UNIQUE_NAME="in",
                QUERY=query,
            ),
            node("tSortRow", UNIQUE_NAME="sort"),
            node(
                "tMap",
                build_mapping_xml(
                    {"out": {"KEY": "s.ID", "DUE": "Var.v", "NOTE": "s.NOTE"}},
                    [("v", "s.TOTAL")],
                ),
                UNIQUE_NAME="map",
            ),
            node("tUniqRow", UNIQUE_NAME="unique"),
            node("tDBOutput", UNIQUE_NAME="write", TABLE='"dw.Staged"'),
            flow("in", "sort", "row1"),
            flow("sort", "map", "s"),
            flow("map", "unique", "out"),
            flow("unique", "write", "row4"),
        ),
        build_job_file(
            "d/carry.item",
            node(
                "tDBInput",
                columns("DUE"),
                UNIQUE_NAME="in",
                QUERY='"select * from staged"',
            ),
            node("tDBOutput", UNIQUE_NAME="write", TABLE="STAGED"),
            flow("in", "write", "row1"),
        ),
        build_job_file(
            "d/report.item",
            node(
                "tDBInput",
                columns("key", "due", "note", "gap", "x"),
                UNIQUE_NAME="in",
                TABLE="staged",
            ),
            node(
                "tFileInputDelimited",
                columns("DUE"),
                UNIQUE_NAME="go",
                FILENAME='"/in/t.csv"',
            ),
            node(
                "tFileOutputDelimited",
                columns("KEY", "DUE", "NOTE", "GAP"),
                UNIQUE_NAME="write",
                FILENAME='context.dir + "/due.csv"',
            ),
            flow("in", "write", "row1"),
            flow("go", "write", "ok", connectorName="SUBJOB_OK"),
        ),
    ]
    lineage_df = trace_estate_column_lineage(
        spark, write_table(tmp_path, JOB_DOCUMENTS, documents)
    )
    assert sorted(collect_rows(lineage_df)) == [
        ("file:due.csv", "DUE", "LOANS", "AMOUNT", 2, True, True),
        ("file:due.csv", "DUE", "RATES", "FEE", 2, True, True),
        ("file:due.csv", "GAP", "STAGED", "GAP", 1, False, True),
        ("file:due.csv", "KEY", "LOANS", "ID", 2, True, True),
    ]


def test_lineage_flags_unresolved_columns(spark, tmp_path):
    origins_by_query = {
        "SELECT EXTRACT(YEAR FROM l.opened) AS a, l.amt AS b FROM loans l": (
            None,
            None,
        ),
        "SELECT ROUND(NVL(ABS(TRUNC(x)),0),2) AS a, y AS b FROM t1": (None, None),
        "SELECT s.a, s.b FROM (SELECT x AS a, y AS b FROM t1) s": (None, None),
        "SELECT x, y FROM t1 UNION ALL SELECT p, q FROM t2": (None, None),
        "SELECT x, t2.y FROM t1 JOIN t2 ON t1.k = t2.k": (None, "T2.Y"),
        "SELECT x, u.y FROM t1, t2 u": (None, None),
        "SELECT * FROM t1 JOIN t2 USING (k)": (None, None),
        "SELECT x, y, z FROM t1": (None, None),
        'SELECT x, y FROM t_" + context.year + "': (None, None),
        "SELECT DATEADD(day, 1, x), TO_CHAR(y, 'from, (') FROM s.t1 t WHERE z": (
            None,
            "T1.Y",
        ),
        "SELECT CAST(x AS DATE), CURRENT_DATE - y FROM t1": ("T1.X", "T1.Y"),
    }

    def build_copy_job(table: str, **settings: str) -> dict:
        reader = node("tDBInput", columns("A", "B"), UNIQUE_NAME="in", **settings)
        writer = node("tDBOutput", UNIQUE_NAME="out", TABLE=table)
        return build_job_file(
            f"d/{table}.item", reader, writer, flow("in", "out", "row1")
        )

    statements = "UPDATE mid SET a = 1", "INSERT INTO journal SELECT * FROM t9"
    documents = [
        *(
            build_copy_job(f"R{i}", QUERY=f'"{sql}"')
            for i, sql in enumerate(origins_by_query)
        ),
        build_copy_job("MID", TABLE="T1"),
        build_copy_job("LAST", TABLE="MID"),
        build_job_file(
            "d/sql.item", *(node("tDBRow", QUERY=f'"{sql}"') for sql in statements)
        ),
    ]
    lineage_df = trace_estate_column_lineage(
        spark, write_table(tmp_path, JOB_DOCUMENTS, documents)
    )
    expected = [
        *(
            (f"R{i}", *pair)
            for i, origins in enumerate(origins_by_query.values())
            for pair in zip("AB", origins)
        ),
        *(("LAST", name, origin) for name in "AB" for origin in (f"T1.{name}", None)),
        ("JOURNAL", None, None),
    ]
    assert_same_rows(
        lineage_df.selectExpr(
            "report", "report_column", "source || '.' || source_column"
        ),
        expected,
    )
    assert lineage_df.filter(
        "is_resolved = (source IS NULL) OR is_external != is_resolved"
    ).isEmpty()


def test_lineage_does_not_broadcast_columns_of_wide_schemas(
    spark, tmp_path, monkeypatch
):
    def build_copy_job(job_no: int) -> dict:
        names = [
            f"C{random.Random(f'{job_no} {i}').getrandbits(256):X}" for i in range(100)
        ]
        reader = node("tDBInput", columns(*names), UNIQUE_NAME="in", TABLE=f"S{job_no}")
        writer = node("tDBOutput", UNIQUE_NAME="out", TABLE=f"R{job_no}")
        return build_job_file(
            f"d/copy{job_no}.item", reader, writer, flow("in", "out", "row1")
        )

    source_dir = write_table(
        tmp_path, JOB_DOCUMENTS, [build_copy_job(job_no) for job_no in range(100)]
    )
    plans = record_planned_broadcasts(monkeypatch)
    assert trace_estate_column_lineage(spark, source_dir).count() == 100 * 100
    assert not [
        plan for plan in plans if re.search(r"BroadcastHashJoin .*flow_column", plan)
    ]
