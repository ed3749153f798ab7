"""XBRL instance flattening.

``parse_instance`` reads one instance with the standard library's expat
parser, without namespace processing, so element names keep their prefix as
written (``idx-cor:Assets``, ``xbrli:context``).  It returns plain values:

* whether the text is well-formed XML, and the root name;
* the identifier of the root's first unprefixed ``context`` child
  (``context/entity/identifier``): its text, whether it has attributes, and
  its ``scheme``;
* the root's ``idx-cor:`` children ("facts") with their ``contextRef``,
  attribute count, stripped text and direct children;
* the ``idx-cor:`` elements at depth 1-3 not ending in ``Member``, for
  profiling.

All rules that choose a value from these arrays run as Spark expressions in
``marketlake.operators.facts``.
"""

from __future__ import annotations

import sys
from collections import Counter
from xml.parsers import expat

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Executors get this module's code with each UDF (pickled by value), so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACT_PREFIX = "idx-cor:"
PROFILE_MAX_DEPTH = 3

CHILD_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("context_ref", T.StringType()),
    T.StructField("n_attrs", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("repeated", T.BooleanType()),
])

FACT_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("context_ref", T.StringType()),
    T.StructField("n_attrs", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_children", T.IntegerType()),
    T.StructField("children", T.ArrayType(CHILD_TYPE)),
])

PROFILE_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("with_text", T.BooleanType()),
])

INSTANCE_TYPE = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("root", T.StringType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("id_found", T.BooleanType()),
    T.StructField("id_text", T.StringType()),
    T.StructField("id_n_attrs", T.IntegerType()),
    T.StructField("id_scheme", T.StringType()),
    T.StructField("facts", T.ArrayType(FACT_TYPE)),
    T.StructField("profile", T.ArrayType(PROFILE_TYPE)),
])


class _Element:
    __slots__ = ("name", "attrs", "parts", "n_children", "depth", "children", "path")

    def __init__(self, name, attrs, depth, path):
        self.name, self.attrs, self.depth, self.path = name, attrs, depth, path
        self.parts: list[str] = []
        self.n_children = 0
        self.children: list[dict] | None = None


def _text(parts: list[str]) -> str | None:
    text = "".join(parts).strip()
    return text or None


def parse_instance(xml: str | None) -> dict:
    """Flatten one XBRL instance (see module docstring)."""
    out = {"well_formed": False, "root": None, "parse_error": None, "id_found": False,
           "id_text": None, "id_n_attrs": None, "id_scheme": None, "facts": [], "profile": []}
    if xml is None:
        out["parse_error"] = "no text"
        return out
    stack: list[_Element] = []
    facts, profile = [], []
    state = {"root": None, "context_seen": False, "identifier": None}

    def start(name, attrs):
        depth = len(stack)
        parent = stack[-1] if stack else None
        if parent is not None:
            parent.n_children += 1
        path = None
        if depth == 0:
            state["root"] = name
        elif depth == 1 and name == "context" and not state["context_seen"]:
            state["context_seen"] = True
            path = "context"
        elif depth == 2 and parent.path == "context" and name == "entity":
            path = "entity" if not getattr(parent, "_entity_seen", False) else None
        elif depth == 3 and parent.path == "entity" and name == "identifier" and state["identifier"] is None:
            path = "identifier"
        el = _Element(name, attrs, depth, path)
        if depth == 1 and name.startswith(FACT_PREFIX):
            el.children = []
        stack.append(el)

    def end(name):
        el = stack.pop()
        text = _text(el.parts)
        if el.path == "identifier":
            state["identifier"] = (text, len(el.attrs), el.attrs.get("scheme"))
        if el.path == "entity" and stack:
            stack[-1].path = "context-done"
        if el.depth == 1 and el.children is not None:
            times = Counter(c["name"] for c in el.children)
            for c in el.children:
                c["repeated"] = times[c["name"]] > 1
            facts.append({"name": el.name, "context_ref": el.attrs.get("contextRef"),
                          "n_attrs": len(el.attrs), "text": text, "n_children": el.n_children,
                          "children": el.children})
        if el.depth == 2 and stack and stack[-1].children is not None:
            stack[-1].children.append({"name": el.name, "context_ref": el.attrs.get("contextRef"),
                                       "n_attrs": len(el.attrs), "text": text, "repeated": False})
        if (1 <= el.depth <= PROFILE_MAX_DEPTH and el.name.startswith(FACT_PREFIX)
                and not el.name.endswith("Member")):
            profile.append({"name": el.name, "depth": el.depth,
                            "with_text": text is not None and el.n_children == 0})

    def chars(data):
        if stack:
            stack[-1].parts.append(data)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(xml, True)
    except expat.ExpatError as exc:
        out["parse_error"] = str(exc)
        return out
    out["well_formed"] = True
    out["root"] = state["root"]
    if state["identifier"] is not None:
        out["id_found"] = True
        out["id_text"], out["id_n_attrs"], out["id_scheme"] = state["identifier"]
    out["facts"] = facts
    out["profile"] = profile
    return out


def _instance_parts(xml: pd.Series) -> pd.DataFrame:
    rows = [parse_instance(x) for x in xml]
    return pd.DataFrame({f.name: [r[f.name] for r in rows] for f in INSTANCE_TYPE.fields})


# Pure, but non-deterministic to Catalyst so filters on its output do not
# duplicate the parse below them: each instance is parsed once.
instance_parts = F.pandas_udf(_instance_parts, INSTANCE_TYPE).asNondeterministic()
