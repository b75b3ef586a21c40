"""Standard-library reference parser for job files, used to verify the estate jobs."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from xml.etree.ElementTree import Element, ParseError, fromstring

from lendflow.estate.declarations import BUILTIN_ROUTINES


@dataclass
class Node:
    number: int
    xml: Element

    @property
    def kind(self) -> str:
        return self.xml.get("componentName", "")

    def __getitem__(self, setting: str) -> str | None:
        matches = self.xml.findall(f"elementParameter[@name='{setting}']")
        return matches[-1].get("value", "") if matches else None

    def unquoted(self, setting: str) -> str:
        return (self[setting] or "").strip('"')

    @property
    def expressions(self) -> list[tuple[str, str, str]]:
        return [
            (
                label or table.get("name", ""),
                entry.get("name", ""),
                entry.get("expression"),
            )
            for node_data in self.xml.iterfind("nodeData")
            for tag, label in (("outputTables", None), ("varTables", "__var__"))
            for table in node_data.iterfind(tag)
            for entry in table.iterfind("mapperTableEntries[@expression!='']")
        ]

    def accesses(self) -> Iterator[tuple[str, str]]:
        def find_tables_after(keywords: str) -> list[str]:
            pattern = rf"(?ai)(?=(?:{keywords})\s+(\w+(?:\.\w+)*))"
            return [
                normalize_table_name(name)
                for name in re.findall(pattern, self["QUERY"] or "")
            ]

        if table := self.unquoted("TABLE"):
            modes = [
                mode
                for marker, mode in (("Input", "READ"), ("Output", "WRITE"))
                if marker in self.kind
            ]
            yield from ((normalize_table_name(table), mode) for mode in modes[:1])
        else:
            yield from (
                (name, "READ")
                for name in find_tables_after("from|join")
                if name != "DUAL"
            )
        if self.kind == "tDBRow":
            yield from (
                (name, "WRITE") for name in find_tables_after(r"update|insert\s+into")
            )


@dataclass
class JobFile:
    path: str
    xml: Element

    def __post_init__(self) -> None:
        self.domain, file_name = ["", *self.path.split("/")][-2:]
        prefix, separator, suffix = file_name.removesuffix(".item").rpartition("_0.")
        self.name = prefix if separator else suffix
        self.version = int(suffix) if separator and suffix.isdecimal() else 0
        self.job_id = f"{self.domain}/{self.name}"
        self.nodes = [
            Node(*indexed_node)
            for indexed_node in enumerate(self.xml.iterfind("node"), 1)
        ]
        self.mappers = [node for node in self.nodes if node.kind == "tMap"]
        self.connections = self.xml.findall("connection")
        self.parameters = [
            p.get("name") for p in self.xml.iterfind("context/contextParameter")
        ]
        routine_elements = self.xml.iterfind("parameters/routinesParameter")
        self.routines = [routine.get("name", "") for routine in routine_elements]
        self.custom_routines = [
            name for name in self.routines if name not in BUILTIN_ROUTINES
        ]
        self.texts = [expr for node in self.nodes for _, _, expr in node.expressions]

    def entering(self, node: Node, attribute: str) -> set[str | None]:
        name = node["UNIQUE_NAME"] or ""
        return {c.get(attribute) for c in self.connections if c.get("target") == name}


def normalize_table_name(table: str) -> str:
    return table.rpartition(".")[2].upper()


def well_formed(documents: Iterable[dict]) -> list[JobFile]:
    files = []
    for document in documents:
        if document["path"].endswith(".item"):
            try:
                files.append(
                    JobFile(document["path"], fromstring(document["xml"].encode()))
                )
            except ParseError:
                continue
    return files


def accesses(files: Iterable[JobFile]) -> set[tuple[str, str, str]]:
    return {
        (f.job_id, *access)
        for f in files
        for node in f.nodes
        for access in node.accesses()
    }


def dependencies(files: Iterable[JobFile]) -> set[tuple[str, str, str]]:
    table_accesses = accesses(files)
    return {
        (writer, reader, writer_table)
        for writer, writer_table, writer_mode in table_accesses
        for reader, reader_table, reader_mode in table_accesses
        if (writer_mode, reader_mode, reader_table) == ("WRITE", "READ", writer_table)
        and writer != reader
    }
