"""Brute-force reference versions of the ETL estate analyses, without Spark or the library's regexes.

SQL is scanned token by token and XML is parsed with the standard library, so a bug in one of the
library's regular expressions is not reproduced here.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import combinations, product
from xml.etree import ElementTree

from tests.support.compare import read_records

KEYWORDS = (
    "AND AS EXISTS FROM IN INSERT JOIN NOT ON OR OVER SELECT USING VALUES WHERE".split()
)
SQL_QUOTES = {"--": "\n", "/*": "*/", "'": "'"}
TEMPLATE_QUOTES = {**SQL_QUOTES, '"': '"', "{#": "#}", "{{": "}}", "{%": "%}"}
VARIABLE = re.compile(r"\$\{([A-Za-z0-9_.]+)\}")
WORD = re.compile(r"[A-Za-z0-9_]+")
TOKEN = re.compile(rf"{VARIABLE.pattern}\.({WORD.pattern})|{WORD.pattern}|[^ \t\r\n]")


def shortest_distances(edges, sources) -> dict:
    """Return the minimum hop count from any of ``sources`` to each reachable node."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distance = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for successor in successors[node] - distance.keys():
            distance[successor] = distance[node] + 1
            queue.append(successor)
    return distance


def levels(edges) -> dict:
    """Return each node's topological level, or None if it is in or downstream of a cycle."""
    edges = set(edges)
    remaining = {node for edge in edges for node in edge}
    node_levels, level = dict.fromkeys(remaining), 0
    while ready := remaining - {dst for src, dst in edges if src in remaining}:
        node_levels.update(dict.fromkeys(ready, level))
        remaining, level = remaining - ready, level + 1
    return node_levels


def cycle_edges(edges) -> list:
    """Return each edge in a cycle, with the ID and size of its strongly connected component."""
    node_levels = levels(edges)
    edges = {edge for edge in edges if node_levels[edge[0]] is None}
    reachable = {
        node: shortest_distances(edges, [node])
        for node in node_levels
        if node_levels[node] is None
    }
    rows = []
    for src, dst in edges:
        if src in reachable[dst]:
            component = [node for node in reachable[src] if src in reachable[node]]
            rows.append((src, dst, min(component), len(component)))
    return rows


def split_code_segments(text: str, delimiters: dict) -> list[tuple[bool, str]]:
    """Split text into ``(is_code, segment)`` pairs, flagging comments and literals as False."""
    segments, start, position = [], 0, 0
    while position < len(text):
        opener = next((o for o in delimiters if text.startswith(o, position)), None)
        if opener is None:
            position += 1
            continue
        end = text.find(delimiters[opener], position + len(opener))
        end = (
            len(text)
            if end < 0
            else end + (0 if opener == "--" else len(delimiters[opener]))
        )
        segments += [(True, text[start:position]), (False, text[position:end])]
        start = position = end
    return [*segments, (True, text[start:])]


def value(element, child):
    return (element.findtext(child) or "").strip(" \t\r\n") or None


class Step:
    def __init__(self, number, element):
        self.number, self.element = number, element
        self.values = [
            value(element, c) for c in ("name", "type", "sql", "schema", "table")
        ]
        self.name, _, self.sql, self.schema, self.table = self.values
        segments = split_code_segments(self.sql or "", SQL_QUOTES)
        self.code = "".join(text if is_code else " " for is_code, text in segments)
        self.tokens = list(TOKEN.finditer(self.code))

    def text(self, index):
        return self.tokens[index][0].upper() if 0 <= index < len(self.tokens) else ""

    def mentions(self, prefixes):
        """Return ``(access, variable, name)`` for each table reference, keyed by token index."""
        indices = range(len(self.tokens))
        cte_names = {
            self.text(i)
            for i in indices
            if self.text(i + 1) + self.text(i + 2) == "AS("
        }
        refs = {}
        for i, token in enumerate(self.tokens):
            prev_token = self.text(i - 1)
            is_write = prev_token in ("INTO", "UPDATE", "TABLE")
            is_unqualified = (
                (is_write or prev_token in ("FROM", "JOIN"))
                and self.text(i).startswith(prefixes)
                and not self.code.startswith(".", token.end())
                and self.text(i) not in cte_names
            )
            is_write = is_write or (self.text(i - 2), prev_token) == ("DELETE", "FROM")
            if token[1] or is_unqualified:
                refs[i] = (
                    "write" if is_write else "read",
                    token[1],
                    (token[2] or token[0]).upper(),
                )
        return refs

    def calls(self, prefixes):
        table_refs = self.mentions(prefixes)
        return [
            i
            for i, token in enumerate(self.tokens)
            if self.text(i + 1) == "("
            and WORD.fullmatch(token[0])
            and not self.code.startswith("(+)", self.tokens[i + 1].start())
            and i not in table_refs
            and self.text(i) not in KEYWORDS
        ]


@dataclass
class File:
    file_path: str
    entity: str
    modified_at: object
    content: str | None

    def __post_init__(self):
        self.variables = VARIABLE.findall(self.content or "")
        try:
            self.root = ElementTree.fromstring(self.content or "")
        except ElementTree.ParseError:
            self.root = ElementTree.Element("broken")
        xpath = {"transformation": "step", "job": "entries/entry"}.get(self.root.tag)
        self.is_sound = xpath is not None
        elements = self.root.findall(xpath) if xpath else []
        self.steps = [
            Step(number, element) for number, element in enumerate(elements, start=1)
        ]


class BruteForce:
    """Computes the expected rows for each job, in a method with the same name as the job."""

    def __init__(self, data_dir):
        entries = defaultdict(dict)
        for entry in read_records(data_dir, "registry_entries"):
            entries[entry["entry_type"]][entry["entry_name"]] = entry
        self.variables = dict(sorted(entries["variable"].items()))
        self.functions = entries["function"]
        self.prefixes = tuple(
            p for v in self.variables.values() for p in self._prefixes(v)
        )
        self.files = [
            File(**row)
            for row in read_records(data_dir, "etl_files")
            if row["file_path"].lower().endswith((".ktr", ".kjb"))
            and row["file_path"] not in entries["exclusion"]
        ]
        self.sound = [file for file in self.files if file.is_sound]
        self.steps = [(file, step) for file in self.files for step in file.steps]
        for file in self.files:
            file.tables = {table for step in file.steps for table in self._tables(step)}
            file.writes = {
                name for access, name, *_ in file.tables if access == "write"
            }
            file.reads = {name for access, name, *_ in file.tables if access == "read"}
            file.edges = set(product(file.reads - file.writes, file.writes))
        nodes = [
            node
            for node in read_records(data_dir, "repo_nodes")
            if node["tree"] == "prod"
        ]
        self.models = {n["node_name"]: n for n in nodes if n["node_type"] == "model"}
        self.declared = {n["node_name"] for n in nodes if n["node_type"] == "source"}
        self.bronze = {}
        for column in read_records(data_dir, "catalog_columns"):
            if column["layer"] == "bronze":
                self.bronze.setdefault(column["table_name"], set()).add(
                    column["column_name"]
                )

    def migration_parse(self):
        for file in self.files:
            if not file.steps:
                yield file.file_path, file.entity, 0, *[None] * 5, not file.is_sound
            for step in file.steps:
                yield file.file_path, file.entity, step.number, *step.values, False

    def etl_node_extract(self):
        for file, step in self.steps:
            if file.root.tag == "transformation":
                fields = [
                    value(field, "name")
                    for field in step.element.findall("fields/field")
                ]
                hops = [
                    h
                    for h in file.root.findall("order/hop")
                    if value(h, "to") == step.name
                ]
                upstream_steps = {value(hop, "from") for hop in hops if step.name} - {
                    None
                }
                field_names = [name for name in fields if name]
                yield file.file_path, step.number, step.name, field_names, sorted(
                    upstream_steps
                )

    def etl_table_references(self):
        return [
            (file.file_path, *table) for file in self.files for table in file.tables
        ]

    def migration_analyze(self):
        for file in self.sound:
            joins = sum(
                [w.upper() for w in WORD.findall(s.code)].count("JOIN")
                for s in file.steps
            )
            calls = sum(len(step.calls(self.prefixes)) for step in file.steps)
            variables = set(file.variables)
            layers = Counter(
                layer for _, layer in {table[1:3] for table in file.tables}
            )
            effort = len(file.steps) + 3 * joins + calls + len(variables)
            yield (
                *(file.file_path, len(file.steps), joins, calls, len(variables)),
                sorted(variables - self.variables.keys()),
                *(layers["bronze"], layers["silver"], layers["gold"], joins >= 25),
                "high" if effort >= 50 else "medium" if effort >= 20 else "low",
            )

    def incremental_strategy_detection(self):
        for file in self.sound:
            used = {name for step in file.steps for name in VARIABLE.findall(step.code)}
            flags = [
                name in used
                for name in ("LOAD_FROM_DATE", "LOAD_UNTIL_DATE", "DELTA_FILTER")
            ]
            flags.append(bool(file.reads & file.writes))
            date_strategy = "combined" if flags[2] or flags[3] else "delta_by_date"
            if any(flags):
                strategy = (
                    "merge_by_key"
                    if flags[1]
                    else date_strategy if flags[0] else "delta_by_id"
                )
                yield file.file_path, *flags, strategy

    def similar_transformations(self):
        groups = defaultdict(list)
        for file in self.sound:
            step_words = [
                [word.upper() for word in WORD.findall(step.code)]
                for step in file.steps
            ]
            if shingles := frozenset(
                shingle for w in step_words for shingle in zip(w, w[1:], w[2:])
            ):
                groups[shingles].append(file.file_path)
        for a, b in combinations(
            sorted(groups, key=lambda shingles: min(groups[shingles])), 2
        ):
            if (similarity := len(a & b) / len(a | b)) >= 0.7:
                yield min(groups[a]), min(groups[b]), len(groups[a]), len(
                    groups[b]
                ), similarity

    def missing_columns(self):
        rows = set()
        for file, step in self.steps:
            for i, token in enumerate(step.tokens):
                if self._kind(token[1]) == "external" and WORD.fullmatch(
                    step.text(i + 1)
                ):
                    table = self._classified("read", token[1], token[2].upper())[1]
                    rows.update(
                        self._lacking(
                            file.file_path, step.code, table, step.text(i + 1)
                        )
                    )
        return rows

    def model_missing_columns(self):
        source_pattern = (
            r"""(?a)\{\{\s*source\s*\(\s*['"]\w+['"]\s*,\s*['"](\w+)['"]\s*\)\s*\}\}"""
        )
        rows = set()
        for name, model in self.models.items():
            marked_sql = re.sub(
                source_pattern,
                r"§\1",
                re.sub(r"(?s)\{#.*?#\}", " ", model["body"] or ""),
            )
            code = "".join(
                t if is_code else " "
                for is_code, t in split_code_segments(marked_sql, SQL_QUOTES)
            )
            for table, alias in re.findall(r"(?a)§(\w+)\s+(\w+)", code):
                rows.update(self._lacking(name, code, table, alias))
        return rows

    def function_inventory(self):
        callers = defaultdict(list)
        for file, step in self.steps:
            for i in step.calls(self.prefixes):
                callers[step.text(i)].append(file)
        for name, files in callers.items():
            entry = self.functions.get(name, {})
            yield (
                *(
                    name,
                    entry.get("kind") or "unknown",
                    bool(entry.get("needs_deployment")),
                ),
                *(
                    len(files),
                    len({f.file_path for f in files}),
                    len({f.entity for f in files}),
                ),
            )

    def function_prerequisites(self):
        paths = defaultdict(set)
        for file, step in self.steps:
            for i in step.calls(self.prefixes):
                paths[file.entity, step.text(i)].add(file.file_path)
        for (entity, name), files in paths.items():
            entry = self.functions.get(name, {})
            default_action = {"expanded": "expand", None: "classify"}.get(
                entry.get("kind")
            )
            if action := "deploy" if entry.get("needs_deployment") else default_action:
                yield entity, name, len(files), min(files), action

    def enum_call_sites(self):
        simple_args_pattern = re.compile(
            r"\s*\(\s*(\w+|\w+\.\w+)\s*,\s*(\d{1,9})\s*\)", re.ASCII
        )
        for file, step in self.steps:
            call_indices = [
                i for i in step.calls(self.prefixes) if step.text(i) == "ENUM_LABEL"
            ]
            for number, i in enumerate(call_indices, start=1):
                match = simple_args_pattern.match(step.code, step.tokens[i].end())
                details = (
                    (True, match[1].upper(), int(match[2]))
                    if match
                    else (False, None, None)
                )
                yield file.file_path, step.number, number, *details

    def enum_call_rewrite(self):
        call_pattern = (
            r"(?ai)(?<![\w.])DWH\.SILVER\.ENUM_LABEL\(\s*(\w+|\w+\.\w+)\s*,\s*4\s*\)"
        )
        for file, step in self.steps:
            alias_ids, rewritten, count = {}, "", 0
            for is_code, text in split_code_segments(step.sql or "", SQL_QUOTES):
                parts = re.split(call_pattern, text) if is_code else [text]
                for i in range(1, len(parts), 2):
                    parts[i] = (
                        f"e{alias_ids.setdefault(parts[i].upper(), len(alias_ids) + 1)}.label"
                    )
                    count += 1
                rewritten += "".join(parts)
            joins = [
                f"LEFT JOIN enum_translations e{n} ON {column} = e{n}.enum_id"
                for column, n in alias_ids.items()
            ]
            if count:
                yield file.file_path, step.number, rewritten, joins, count

    def sql_variable_substitution(self):
        for file, step in self.steps:
            parts = VARIABLE.split(step.sql or "")
            unresolved = set()
            for i in range(1, len(parts), 2):
                name = parts[i]
                parts[i] = self.variables.get(name, {}).get("mapped_value")
                if parts[i] is None:
                    parts[i] = "${" + name + "}"
                    unresolved.add(name)
                elif self._kind(name) == "external" and parts[i + 1].startswith("."):
                    parts[i : i + 2] = f"BRONZE.{parts[i]}_", parts[i + 1][1:]
            if step.sql:
                yield file.file_path, step.number, "".join(parts), sorted(unresolved)

    def lineage_edges(self):
        paths = defaultdict(list)
        for file in self.files:
            for edge in file.edges:
                paths[edge].append(file.file_path)
        return [(*edge, len(files), min(files)) for edge, files in paths.items()]

    def lineage_levels(self):
        return levels(row[:2] for row in self.lineage_edges()).items()

    def lineage_cycles(self):
        return self._with_breaks([row[:2] for row in self.lineage_edges()])

    def model_cycles(self):
        inputs = {
            name: self._inputs(model, "ref", "source")
            for name, model in self.models.items()
        }
        return self._with_breaks(
            [(src, dst) for dst, names in inputs.items() for src in names]
        )

    def migration_execution_order(self):
        for entity, files in self._by_entity(self.sound).items():
            edges = [
                (writer.file_path, reader.file_path)
                for writer, reader in product(files, files)
                if writer.writes & (reader.reads - reader.writes)
            ]
            level = {file.file_path: 0 for file in files} | levels(edges)
            order = (
                []
                if None in level.values()
                else sorted(level, key=lambda p: (level[p], p))
            )
            for path in level:
                parents = sorted(src for src, dst in edges if dst == path)
                yield path, entity, parents, level[path], (
                    order.index(path) + 1 if order else None
                )

    def missing_sources(self):
        written = {table for file in self.files for table in file.writes}
        counts = Counter()
        for file in self.files:
            external, internal = (
                self._reads(file, origin) for origin in ("external", "internal")
            )
            counts.update(
                (file.entity, t, "undeclared") for t in external - self.declared
            )
            counts.update(
                (file.entity, t, "absent") for t in external - self.bronze.keys()
            )
            counts.update((file.entity, t, "no_producer") for t in internal - written)
        return [(*key, count) for key, count in counts.items()]

    def shared_models(self):
        writers_by_table = self._users("write")
        for name, entities in self._users("read", "write").items():
            writers = writers_by_table[name]
            exists = name in self.models
            if len(entities) > 1:
                yield name, len(entities), len(writers), min(
                    writers, default=None
                ), exists

    def parallel_migration_groups(self):
        entity_sets = [
            e
            for name, e in self._users("read", "write").items()
            if name not in self.models
        ]
        edges = {
            pair for entities in entity_sets for pair in product(entities, entities)
        }
        groups = {
            entity: shortest_distances(edges, [entity])
            for entity in self._by_entity(self.files)
        }
        return [(entity, min(group), len(group)) for entity, group in groups.items()]

    def migration_readiness(self):
        for entity, files in self._by_entity(self.files).items():
            blockers = (
                sum(not file.is_sound for file in files),
                len(
                    {name for file in files for name in file.variables}
                    - self.variables.keys()
                ),
                len(
                    {t for f in files for t in self._reads(f, "external")}
                    - self.bronze.keys()
                ),
                None in levels(edge for file in files for edge in file.edges).values(),
            )
            yield entity, len(files), *blockers, not any(blockers)

    def migration_generation_plan(self):
        model_dirs = {"stg": "silver/silver_adq", "mas": "silver/silver_mas"}
        created = set()
        for path in sorted(file.file_path for file in self.sound):
            stem = path.split("/")[-1].lower()[:-4]
            if stem.startswith(("adq_", "mas_", "d_", "f_")):
                name = re.sub("^adq_", "stg_", stem)
                action = "skip_duplicate" if name in created else "create"
                action = "skip_existing" if name in self.models else action
                created.add(name)
                yield path, name, f"{model_dirs.get(name[:3], 'gold')}/{name}.sql", action

    def model_autofix(self):
        pattern = r"(?ai)(?<![\w.])(FORM|SLECT)(?!\w)"
        fixes = {"FORM": "FROM", "SLECT": "SELECT"}
        for name, model in self.models.items():
            fixed, count = "", 0
            for is_code, text in split_code_segments(
                model["body"] or "", TEMPLATE_QUOTES
            ):
                count += len(re.findall(pattern, text)) if is_code else 0
                fixed += (
                    re.sub(pattern, lambda m: fixes[m[0].upper()], text)
                    if is_code
                    else text
                )
            undeclared_sources = sorted(self._inputs(model, "source") - self.declared)
            if count or undeclared_sources:
                yield name, fixed, count, undeclared_sources

    def downstream_reach_approx(self):
        inputs = {
            name: self._inputs(model, "ref", "source")
            for name, model in self.models.items()
        }
        edges = [
            (src, dst) for dst, sources in inputs.items() for src in sources - {dst}
        ]
        out_degree = Counter(src for src, _ in edges)
        names = [*self.models, *self.declared]
        return [
            (name, out_degree[name], len(shortest_distances(edges, [name])) - 1)
            for name in names
        ]

    @staticmethod
    def _with_breaks(edges):
        def layer_sort_key(name):
            prefix = "".join(name.upper().partition("_")[:2])
            return {"STG_": 1, "MAS_": 2, "D_": 3, "F_": 4}.get(prefix, 0), name

        return [
            (*row, layer_sort_key(row[1]) <= layer_sort_key(row[0]))
            for row in cycle_edges(edges)
        ]

    @staticmethod
    def _inputs(model, *kinds):
        without_comments = re.sub(r"(?s)\{#.*?#\}", " ", model["body"] or "")
        normalized = re.sub(r"\s", "", without_comments).replace('"', "'")
        patterns = {
            "ref": r"\{\{ref\('(\w+)'\)\}\}",
            "source": r"\{\{source\('\w+','(\w+)'\)\}\}",
        }
        return {
            name for kind in kinds for name in re.findall(patterns[kind], normalized)
        }

    @staticmethod
    def _prefixes(variable):
        return tuple(
            prefix.upper() for prefix in variable["table_prefixes"] or () if prefix
        )

    @staticmethod
    def _by_entity(files):
        files_by_entity = defaultdict(list)
        for file in files:
            files_by_entity[file.entity].append(file)
        return files_by_entity

    @staticmethod
    def _reads(file, origin):
        return {
            table[1]
            for table in file.tables
            if (table[0], table[3]) == ("read", origin)
        }

    def _lacking(self, referrer, code, table, alias):
        catalog_columns = self.bronze.get(table, ())
        for unquoted, quoted in re.findall(
            rf'(?ai)(?<!\w){alias}\.(?=(\w+)|"(\w+)")', code
        ):
            column = quoted or unquoted.upper()
            case_variant = min(
                (c for c in catalog_columns if c.upper() == column.upper()),
                default=None,
            )
            if catalog_columns and column not in catalog_columns:
                yield referrer, table, column, (
                    "wrong_case" if case_variant else "missing"
                ), case_variant

    def _users(self, *access_types):
        entities_by_table = defaultdict(set)
        for file in self.files:
            for access, name, _, origin in file.tables:
                if origin == "internal" and access in access_types:
                    entities_by_table[name.lower()].add(file.entity)
        return entities_by_table

    def _kind(self, variable):
        return self.variables.get(variable, {}).get("kind")

    def _tables(self, step):
        table_refs = list(step.mentions(self.prefixes).values())
        if step.table:
            schema_match = VARIABLE.fullmatch(step.schema or "")
            table_refs.append(
                ("write", schema_match and schema_match[1], step.table.upper())
            )
        return [self._classified(*ref) for ref in table_refs]

    def _classified(self, access, variable, name):
        if self._kind(variable) in ("external", "internal"):
            entry = self.variables[variable]
        else:
            internal = [v for v in self.variables.values() if v["kind"] == "internal"]
            entry = next(
                (v for v in internal if name.startswith(self._prefixes(v))), {}
            )
        if entry.get("kind") == "external" and entry["mapped_value"] is not None:
            name = f"{entry['mapped_value']}_{name}"
        return access, name, entry.get("layer"), entry.get("kind")
