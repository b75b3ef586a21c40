"""Define the job file XML schema and map it to the nested inventory columns.

XML parsing dominates the cost of an estate job, and Spark cannot apply schema pruning to it.
Callers therefore specify the sections they need, and all other sections are skipped.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.rows import with_column_no_pushdown

# The last four sections are nested under nodes, with "columns" nested under "schemas".
ALL_SECTIONS = (
    "contexts",
    "routines",
    "connections",
    "settings",
    "schemas",
    "columns",
    "expressions",
)

_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "#unreadable",
    "valueTag": "#text",
    "ignoreSurroundingSpaces": "false",
}

# Spark's XML reader ignores namespaces and stops at the end of the root element, so also check that
# the root's prefix is declared and only whitespace, comments and processing instructions follow.
_COMMENT_OR_PI_PATTERN = r"(?><!--.*?-->|<\?.*?\?>)"
_SINGLE_ROOT_PATTERN = rf"""(?sx) \A \x{{FEFF}}?
    (?: \s++ | {_COMMENT_OR_PI_PATTERN} | <!DOCTYPE [^\[>]*+ (?>\[.*?\]\s*>|>) )*+
    < (?! (?<prefix>[^\s/>:]++): (?![^<]*\sxmlns:\k<prefix>\s*=) )
    (?<root>[^\s/>]++) (?: [^"'/>]++ | "[^"]*+" | '[^']*+' )*+
    (?: /> | > (?: [^<]+ | {_COMMENT_OR_PI_PATTERN} | (?><!\[CDATA\[.*?\]\]>) | <(?!/?\k<root>[\s/>]) )*+
               (?: <\k<root>[\s/>] .* )? </\k<root>\s*> )
    (?: \s++ | {_COMMENT_OR_PI_PATTERN} )*+ \z"""


class _SectionSpec(NamedTuple):
    """A section's XML read schema (attributes prefixed with ``_``) and SQL field expressions."""

    ddl: str
    fields: dict[str, str]


def with_job_content(
    files: DataFrame, sections: Collection[str] = ALL_SECTIONS
) -> DataFrame:
    """Parse the ``xml`` column and add ``well_formed``, ``nodes`` and the requested sections.

    Arrays are in document order and never null. Password values are dropped here so that they
    cannot leak downstream.
    """
    if unknown := set(sections) - set(ALL_SECTIONS):
        raise ValueError(f"a job file has no parts {sorted(unknown)}")
    job_spec = _merge_specs(
        {"nodes", *sections},
        contexts=_build_contexts_spec(),
        routines=_build_routines_spec(),
        nodes=_build_nodes_spec(sections),
        connections=_build_connections_spec(),
    )
    parsed_doc = F.struct(
        F.from_xml("xml", f"{job_spec.ddl}, `#unreadable` string", _XML_OPTIONS).alias(
            "root"
        ),
        F.col("xml").rlike(_SINGLE_ROOT_PATTERN).alias("is_sound"),
    )
    return with_column_no_pushdown(files, "doc", parsed_doc).selectExpr(
        *files.columns,
        *(f"{expr} AS {name}" for name, expr in job_spec.fields.items()),
        "doc.root.`#unreadable` IS NULL AND doc.is_sound AS well_formed",
    )


def _merge_specs(
    selected_names: Collection[str], **specs: _SectionSpec
) -> _SectionSpec:
    selected_specs = [spec for name, spec in specs.items() if name in selected_names]
    fields = {
        name: expr for spec in selected_specs for name, expr in spec.fields.items()
    }
    return _SectionSpec(", ".join(spec.ddl for spec in selected_specs), fields)


def _build_transform_sql(array_expr: str, lambda_var: str, element_expr: str) -> str:
    """Build a SQL ``transform`` expression that treats a null array as empty."""
    return f"transform(coalesce({array_expr}, array()), {lambda_var} -> {element_expr})"


def _build_struct_sql(**fields: str) -> str:
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"


def _build_contexts_spec() -> _SectionSpec:
    parameter = _build_struct_sql(
        parameter_name="p._name",
        parameter_type="p._type",
        parameter_value="if(p._type = 'id_Password', NULL, coalesce(p._value, ''))",
        parameter_comment="coalesce(p._comment, '')",
    )
    context = _build_struct_sql(
        context_name="coalesce(c._name, 'Default')",
        parameters=_build_transform_sql("c.contextParameter", "p", parameter),
    )
    return _SectionSpec(
        """context array<struct<_name string, contextParameter array<struct<
            _name string, _type string, _value string, _comment string>>>>""",
        {"contexts": _build_transform_sql("doc.root.context", "c", context)},
    )


def _build_routines_spec() -> _SectionSpec:
    names = _build_transform_sql("p.routinesParameter", "r", "coalesce(r._name, '')")
    return _SectionSpec(
        "parameters array<struct<routinesParameter array<struct<_name string>>>>",
        {
            "routines": f"flatten({_build_transform_sql('doc.root.parameters', 'p', names)})"
        },
    )


def _build_connections_spec() -> _SectionSpec:
    connection = _build_struct_sql(
        source_node="c._source",
        target_node="c._target",
        label="c._label",
        connector="coalesce(c._connectorName, 'FLOW')",
    )
    return _SectionSpec(
        """connection array<struct<
            _source string, _target string, _label string, _connectorName string>>""",
        {"connections": _build_transform_sql("doc.root.connection", "c", connection)},
    )


def _build_nodes_spec(sections: Collection[str]) -> _SectionSpec:
    node_spec = _merge_specs(
        {"kind", *sections},
        kind=_SectionSpec(
            "_componentName string",
            {"component_name": "coalesce(n._componentName, '')"},
        ),
        settings=_build_settings_spec(),
        schemas=_build_schemas_spec(sections),
        expressions=_build_expressions_spec(),
    )
    nodes = _build_transform_sql(
        "doc.root.node", "n", _build_struct_sql(**node_spec.fields)
    )
    return _SectionSpec(f"node array<struct<{node_spec.ddl}>>", {"nodes": nodes})


def _build_settings_spec() -> _SectionSpec:
    def build_last_value_sql(name: str) -> str:
        matches = f"filter(n.elementParameter, s -> s._name = '{name}')"
        return f"try_element_at(transform({matches}, s -> coalesce(s._value, '')), -1)"

    return _SectionSpec(
        "elementParameter array<struct<_name string, _value string>>",
        {
            "unique_name": f"coalesce({build_last_value_sql('UNIQUE_NAME')}, '')",
            "label": f"""coalesce(btrim({build_last_value_sql("LABEL")}, '"'), '')""",
            "query_text": build_last_value_sql("QUERY"),
            "table_text": build_last_value_sql("TABLE"),
            "file_text": build_last_value_sql("FILENAME"),
            "data_action": build_last_value_sql("DATA_ACTION"),
            "db_version": build_last_value_sql("DB_VERSION"),
        },
    )


def _build_schemas_spec(sections: Collection[str]) -> _SectionSpec:
    column = _build_struct_sql(
        column_name="c._name",
        column_type="c._type",
        column_length="c._length",
        is_nullable="c._nullable <=> 'true'",
        is_key="c._key <=> 'true'",
        source_type="coalesce(c._sourceType, '')",
    )
    schema_spec = _merge_specs(
        {"names", *sections},
        names=_SectionSpec(
            "_connector string, _name string",
            {
                "connector": "coalesce(m._connector, '')",
                "schema_name": "coalesce(m._name, '')",
            },
        ),
        columns=_SectionSpec(
            """column array<struct<_name string, _type string, _length string, _nullable string,
                _key string, _sourceType string>>""",
            {"columns": _build_transform_sql("m.column", "c", column)},
        ),
    )
    schemas = _build_transform_sql(
        "n.metadata", "m", _build_struct_sql(**schema_spec.fields)
    )
    return _SectionSpec(
        f"metadata array<struct<{schema_spec.ddl}>>", {"schemas": schemas}
    )


def _build_expressions_spec() -> _SectionSpec:
    def build_entries_sql(tables_expr: str, output_name: str, is_variable: str) -> str:
        entry = _build_struct_sql(
            output_name=output_name,
            column_name="coalesce(e._name, '')",
            expression="e._expression",
            is_variable=is_variable,
        )
        non_empty_entries = _build_transform_sql(
            "filter(t.mapperTableEntries, e -> e._expression != '')", "e", entry
        )
        return f"flatten({_build_transform_sql(tables_expr, 't', non_empty_entries)})"

    outputs = build_entries_sql(
        "d.outputTables", "coalesce(t._name, '')", is_variable="false"
    )
    variables = build_entries_sql("d.varTables", "'__var__'", is_variable="true")
    tables_ddl = """array<struct<_name string,
        mapperTableEntries array<struct<_name string, _expression string>>>>"""
    return _SectionSpec(
        f"nodeData array<struct<outputTables {tables_ddl}, varTables {tables_ddl}>>",
        {
            "expressions": f"flatten({_build_transform_sql('n.nodeData', 'd', f'concat({outputs}, {variables})')})"
        },
    )
