"""Main text of web pages, by templates inferred from the pages of each host.

A page is read as a stream of text blocks, each with the path of elements around
it. The streams of a host are aligned one after another into a template without
alternatives: where they differ, a block becomes optional; where one repeats, a
repeated group; where its text differs, a slot. The template tells which elements
hold the varying text, and so where the host keeps its articles; marks such as
<article> are one hint for that. An article keeps all its text, also what the host
repeats in each. Only where articles lie in the bare page, in no element of their own,
the lines of the template before its first slot and after its last are left out.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.scratch import saved

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output progress q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
CELLS = frozenset(["td", "th", "br", "img"])  # these part words, not blocks
CLOSES = {"li": ("li", "p"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}  # open elements that a tag ends
NOT_TEXT = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video button select textarea "
    "nav header footer aside menu dialog".split()
)
NOT_TEXT_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu toolbar".split())
NOT_TEXT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|disqus|footer|masthead|menu|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

ASIDE = "?"  # before the name of an element that is left out unless it holds most of the varying text
MARKED_WEIGHT = 10  # how much more a character counts inside an element marked as article
MERGED_TEMPLATES = 32  # about how many templates of a host one task aligns
_TEMPLATES = "host string, part long, pages long, template string"
_VARIES = re.compile(r"[\d/]+")  # numbers in names, such as that of the page

Block = tuple[str, str]  # path and text


# A comment, a declaration, or a tag as (slash, name, attributes); a tag with an open quote ends at the next ">".
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(id|class|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "title", "textarea")}


class _Blocks:
    """Collects the text blocks outside menus, scripts and the like."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        # Element, its name in paths, and whether its text counts: None where it does only if there are blocks inside.
        self._open: list[tuple[str, str, bool | None]] = []
        self._text: list[str] = []
        at = 0
        while found := _TAG.search(page, at):
            self._data(page[at : found.start()])
            at = found.end()
            slash, tag, given = found.groups()[:3] if found[2] else found.groups()[3:]
            if not tag:
                continue
            tag = tag.lower()
            if tag in CELLS:
                self._text.append(" ")
            elif slash:
                self._end(tag)
            else:
                self._start(tag, given)
                if tag in _RAW:  # its content is no markup
                    end = _RAW[tag].search(page, at)
                    at = end.start() if end else len(page)
        self._data(page[at:])
        self._end_block()

    def _data(self, text: str) -> None:
        if text and (not self._open or self._open[-1][2]):
            self._text.append(unescape(text) if "&" in text else text)

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(("/".join(name for _, name, _ in self._open if name), text))
            self._text = []

    def _start(self, tag: str, given: str) -> None:
        if tag not in INLINE:
            self._end_block()
            nearest = next((i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] not in INLINE), None)
            if nearest is not None and self._open[nearest][0] in CLOSES.get(tag, ("p",)):
                del self._open[nearest:]
        if tag in VOID:
            return
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(given)} if given else {}
        name = f"{values.get('id', '')} {values.get('class', '')}".strip() if values else ""
        counts = self._open[-1][2] if self._open else True
        if tag in NOT_TEXT or "hidden" in values or values.get("role") in NOT_TEXT_ROLES:
            counts = False
        aside = tag == "form" or bool(name and tag not in ("html", "body") and NOT_TEXT_NAMES.search(name))
        path_name = (ASIDE if aside else "") + (f"{tag}.{_VARIES.sub('0', name)}" if name else tag)
        if tag not in INLINE:
            if counts is None:  # an inline element around blocks is one of them
                self._open = [(t, n, True if c is None else c) for t, n, c in self._open]
                counts = True
            self._open.append((tag, path_name, counts))
        elif aside and counts:
            self._open.append((tag, path_name, None))
        elif not counts:
            self._open.append((tag, "", counts))

    def _end(self, tag: str) -> None:
        at = next((i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag), None)
        if tag not in INLINE:
            self._end_block()
            if at is not None:
                del self._open[at:]
        elif at is not None:
            del self._open[at]


def page_blocks(html: str | None) -> list[Block]:
    """(path, text) of a page's blocks in order; white space inside a block becomes one space."""
    return _Blocks(html or "").blocks


@dataclass
class Part:
    """One place of a template; ``text`` is None once pages differ there, and ``pages`` have it."""

    path: str
    text: str | None
    chars: int
    optional: bool = False
    repeated: bool = False
    pages: int = 1


def _marked(name: str) -> bool:
    return name.lstrip(ASIDE).split(".", 1)[0] in ("article", "main")


def _elements(path: str) -> list[str]:
    """Paths of the elements around a block that can hold an article; those inside a marked one only if set aside."""
    names = path.split("/")
    last = max((i for i, name in enumerate(names) if _marked(name)), default=None)
    # A plain element that only wraps one block holds no article.
    end = len(names) - ("." not in names[-1]) if last is None else last + 1
    return ["/".join(names[: k + 1]) for k, name in enumerate(names) if k < end or name.startswith(ASIDE)]


def _weight(path: str, text: str) -> int:
    return len(text) * (MARKED_WEIGHT if any(map(_marked, path.split("/"))) else 1)


@dataclass
class Template:
    """What the pages of a host have in common.

    ``held`` has, for each element, the characters in it, all characters of the
    pages that have it, and the number of these pages.
    """

    pages: int = 0
    parts: list[Part] = field(default_factory=list)
    held: dict[str, list[int]] = field(default_factory=dict)

    @staticmethod
    def of(blocks: list[Block]) -> "Template":
        groups: list[tuple[str, list[str]]] = []
        for path, text in blocks:
            if groups and groups[-1][0] == path:
                groups[-1][1].append(text)
            else:
                groups.append((path, [text]))
        parts = [Part(path, "\n".join(t), _weight(path, "".join(t)), False, len(t) > 1) for path, t in groups]
        total = sum(p.chars for p in parts)
        held: dict[str, list[int]] = {}
        for part in parts:
            for element in _elements(part.path):
                held.setdefault(element, [0, total, 1])[0] += part.chars
        return Template(1, parts, held)

    def aligned(self, other: "Template") -> "Template":
        """The template that covers both; equal paths in order are matched."""
        if not self.pages or not other.pages:
            return self if self.pages else other
        a, b = ([p.path for p in t.parts] for t in (self, other))
        same = [(0, 0, len(a))] if a == b else SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
        parts: list[Part] = []
        i = j = 0
        for x, y, size in [*same, (len(a), len(b), 0)]:
            parts += [replace(p, optional=True) for p in self.parts[i:x] + other.parts[j:y]]
            for p, q in zip(self.parts[x : x + size], other.parts[y : y + size]):
                text = p.text if p.text == q.text else None
                optional, repeated = p.optional or q.optional, p.repeated or q.repeated
                parts.append(Part(p.path, text, p.chars + q.chars, optional, repeated, p.pages + q.pages))
            i, j = x + size, y + size
        merged: list[Part] = []
        for p in parts:  # neighbours at one path are one repeated group
            if merged and merged[-1].path == p.path:
                last = merged[-1]
                merged[-1] = Part(p.path, None, last.chars + p.chars, last.optional and p.optional, True, max(last.pages, p.pages))
            else:
                merged.append(p)
        held = dict(self.held)
        for element, sums in other.held.items():
            held[element] = [x + y for x, y in zip(held[element], sums)] if element in held else sums
        return Template(self.pages + other.pages, merged, held)

    def _is_fixed(self, part: Part) -> bool:
        """Whether nine pages in ten say the same there; a few odd pages of a host change nothing."""
        return self.pages >= 3 and part.text is not None and 10 * part.pages >= 9 * self.pages

    def _edge(self, parts: list[Part]) -> list[Part]:
        """The fixed parts before the first slot; what few pages have is passed over."""
        edge = []
        for part in parts:
            if self._is_fixed(part):
                edge.append(part)
            elif 10 * part.pages > self.pages:
                return edge
        return []  # no slot at all: copies of one page

    def rule(self) -> dict[str, list]:
        """Where the articles are: the elements with most of the varying text of the pages that have them.

        ``inside`` has those with more than two thirds; ``kept`` has those that
        their names would set aside, but that hold more than half. ``before`` and
        ``after`` have the fixed blocks at the page's ends, unless they are most of it.
        """
        same: dict[str, int] = defaultdict(int)  # characters by element that are equal on all pages
        for part in filter(self._is_fixed, self.parts):
            for element in ["", *_elements(part.path)]:
                same[element] += part.chars
        inside, kept = [], []
        for element, (chars, total, pages) in self.held.items():
            chars -= same[element] * pages // self.pages
            total -= same[""] * pages // self.pages
            if 3 * chars > 2 * total:
                inside.append(element)
            if 2 * chars > total and element.rsplit("/", 1)[-1].startswith(ASIDE):
                kept.append(element)
        before, after = self._edge(self.parts), self._edge(self.parts[::-1])
        if 2 * sum(p.chars for p in before + after) > sum(p.chars for p in self.parts):
            before = after = []
        ends = {name: [[p.path, line] for p in edge for line in p.text.split("\n")] for name, edge in (("before", before), ("after", after))}
        return {"inside": inside, "kept": kept, **ends}


def _set_aside(path: str, kept: set[str]) -> bool:
    if ASIDE not in path:
        return False
    names = path.split("/")
    return any(name.startswith(ASIDE) and "/".join(names[: k + 1]) not in kept for k, name in enumerate(names))


def _without_ends(blocks: list[Block], before: list[list[str]], after: list[list[str]]) -> list[Block]:
    """Blocks without those at the start and the end that the host's template has there."""
    first, last = 0, len(blocks)
    while first < last and list(blocks[first]) in before:
        first += 1
    while last > first and list(blocks[last - 1]) in after:
        last -= 1
    return blocks[first:last] or blocks


def main_text(html: str | None, rule: str | None = None) -> str:
    """The article's blocks, joined by line feeds; ``rule`` is that of the page's host, or else of the page alone."""
    blocks = page_blocks(html)
    known = json.loads(rule) if rule else Template.of(blocks).rule()
    kept, inside = set(known["kept"]), set(known["inside"])
    blocks = [(path, text) for path, text in blocks if not _set_aside(path, kept)]
    holders = {element for path in {path for path, _ in blocks} for element in _elements(path) if element in inside}
    holder = max(holders, key=lambda element: (element.count("/"), element), default="")
    if holder:
        blocks = [(path, text) for path, text in blocks if f"{path}/".startswith(f"{holder}/")]
    if "." not in holder and not any(map(_marked, holder.split("/"))):  # the bare page, not an element for articles
        blocks = _without_ends(blocks, known["before"], known["after"])
    return "\n".join(text for _, text in blocks)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_rules(pages: DataFrame) -> DataFrame:
    """(host, rule) of every host, from all its pages.

    Each task first aligns its own pages of a host. The templates that tasks
    made are then aligned in rounds, some of them at a time, so no task gets all
    those of a host with a third of all pages.
    """

    def rows(host: str, part: int, template: Template) -> tuple:
        return host, part, template.pages, json.dumps([[list(vars(p).values()) for p in template.parts], template.held])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Template] = defaultdict(Template)
        part, size = TaskContext.get().partitionId() << 32, 0

        def made() -> pd.DataFrame:
            return pd.DataFrame([rows(h, part, t) for h, t in found.items()], columns=["host", "part", "pages", "template"])

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                blocks = page_blocks(html)
                found[host] = found[host].aligned(Template.of(blocks))
                size += len(blocks)
            if size > 500_000:
                yield made()
                found.clear()
                part, size = part + 1, 0
        yield made()

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        whole = Template()
        for count, template in sorted(zip(group["pages"], group["template"])):
            parts, held = json.loads(template)
            whole = whole.aligned(Template(int(count), [Part(*p) for p in parts], held))
        return pd.DataFrame([rows(*key, whole)], columns=["host", "part", "pages", "template"])

    @F.pandas_udf("string")
    def rule(pages: pd.Series, template: pd.Series) -> pd.Series:
        read = ((int(count), *json.loads(text)) for count, text in zip(pages, template))
        return pd.Series([json.dumps(Template(n, [Part(*p) for p in parts], held).rule()) for n, parts, held in read], dtype=object)

    read = pages.select(_host(F.col("url")).alias("host"), "html")
    templates = saved(read.mapInPandas(align, _TEMPLATES), "host-templates")
    while (most := templates.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        groups = -(-most // MERGED_TEMPLATES)
        dealt = templates.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(groups)))
        templates = saved(dealt.groupBy("host", "part").applyInPandas(join, _TEMPLATES), "host-templates")
    return templates.select("host", rule("pages", "template").alias("rule"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url, text and n_chars (code points).

    A page without an article, null or empty html included, has an empty text.
    Pages without a readable host share one template.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series, rule: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, r) for h, r in zip(html, rule)], dtype=object)

    # Written first, so that the planner knows its size: a small table is sent to all tasks.
    rules = saved(host_rules(pages), "host-rules")
    read = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")).join(rules, "host", "left")
    texts = read.select("page_id", "url", extract("html", "rule").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
