"""Builders for small XML job definitions."""

from collections.abc import Iterable, Mapping
from xml.sax.saxutils import quoteattr


def build_xml_element(tag: str, *children: str, **attributes: str) -> str:
    attrs_xml = "".join(
        f" {name}={quoteattr(value)}" for name, value in attributes.items()
    )
    return (
        f"<{tag}{attrs_xml}>{''.join(children)}</{tag}>"
        if children
        else f"<{tag}{attrs_xml}/>"
    )


def build_job_file(path: str, *children: str) -> dict:
    body = "\n  ".join(children)
    xml = f'<?xml version="1.0"?>\n<j:Process xmlns:j="urn:example:job">\n  {body}\n</j:Process>\n'
    return {"path": path, "xml": xml}


def node(component: str, *children: str, **settings: str) -> str:
    parameters = [
        build_xml_element("elementParameter", name=name, value=v)
        for name, v in settings.items()
    ]
    return build_xml_element("node", *parameters, *children, componentName=component)


def columns(*names: str) -> str:
    column_elements = (
        build_xml_element("column", name=name, type="id_String") for name in names
    )
    return build_xml_element("metadata", *column_elements, connector="FLOW")


def build_mapping_xml(
    outputs: Mapping[str, Mapping[str, str]], variables: Iterable[tuple] = ()
) -> str:
    def build_entries(pairs: Iterable[tuple]) -> list[str]:
        return [
            build_xml_element("mapperTableEntries", name=name, expression=expr)
            for name, expr in pairs
        ]

    tables = [
        build_xml_element("outputTables", *build_entries(e.items()), name=n)
        for n, e in outputs.items()
    ]
    return build_xml_element(
        "nodeData",
        build_xml_element("varTables", *build_entries(variables), name="Var"),
        *tables,
    )


def flow(source: str, target: str, label: str, **attributes: str) -> str:
    return build_xml_element(
        "connection", source=source, target=target, label=label, **attributes
    )


def build_etl_job_file(
    path: str, input_tables: Iterable[str], output_tables: Iterable[str]
) -> dict:
    input_nodes = [node("tDBInput", TABLE=f'"{table}"') for table in input_tables]
    return build_job_file(
        path,
        *input_nodes,
        *(node("tDBOutput", TABLE=f'"{table}"') for table in output_tables),
    )
