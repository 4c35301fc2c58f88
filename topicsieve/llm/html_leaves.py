"""Executor-side parsing of web pages into leaves, and of leaves into feature vectors.

A leaf is the text between two block-level tags. Its tag path is a bitmask: a few bits hold semantic
cues from its ancestors, and the rest hold their hashed tag, class and id names.
"""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np

from topicsieve.llm.words import TokenizedTexts

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
UNRENDERED_TAGS = set(
    "iframe noscript object script style svg template textarea title".split()
)
RAW_TEXT_TAGS = "script style textarea title".split()
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Semantic cue flags inherited from ancestors. FURNITURE marks boilerplate, and ENCLOSED marks
# content nested in boilerplate, such as a user comment.
ARTICLE, MAIN, FURNITURE, ENCLOSED, HEADER, HEADING, PARAGRAPH = (
    1 << n for n in range(7)
)
N_CUES = 7
N_NAMES = 121
N_WORD_CELLS = 32
N_MEASURES = 4
N_FEATURES = N_CUES + N_NAMES + N_WORD_CELLS + N_MEASURES
NAME_FEATURES = slice(N_CUES, N_CUES + N_NAMES)

# Tags, and keywords in class, id and role attributes, that commonly identify these page sections.
BOILERPLATE_TAGS = "aside button dialog footer form menu nav select".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer "
    "legal login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply respond share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget"
).split()
MAIN_CONTENT_WORDS = "article content entry main post story".split()
HEADER_WORDS = "head header".split()
_TAG_CUES = {
    **dict.fromkeys(BOILERPLATE_TAGS, FURNITURE),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
    **{"article": ARTICLE, "main": MAIN, "header": HEADER, "p": PARAGRAPH},
}
_WORD_CUES = {
    FURNITURE: BOILERPLATE_WORDS,
    HEADER: HEADER_WORDS,
    MAIN: MAIN_CONTENT_WORDS,
}
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not a section of it.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with)-\S*|-(?:has|no|with)-\S*"
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Python's built-in parser can raise or take quadratic time on malformed markup. As in the HTML
# standard, any unterminated construct here extends to the end of the page.
_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Eight digits are enough to detect an out-of-range character reference.
_DECIMAL_REFERENCE_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Leaf(NamedTuple):
    text: str
    path: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    block_tag: str
    shown: bool
    in_link: bool


def _hash_name_to_bit(name: str) -> int:
    return 1 << N_CUES + zlib.crc32(name.encode()) % N_NAMES


def _compute_path_bits(parent_path: int, tag: str, names: str) -> int:
    cue = _TAG_CUES.get(tag, 0)
    path = parent_path | _hash_name_to_bit(tag)
    if names and tag not in ("html", "body"):
        words = {
            word.lower()
            for word in _NAME_WORD_RE.findall(_MODIFIER_CLASS_RE.sub("", names))
        }
        for word in words:
            path |= _hash_name_to_bit(word)
        for word_cue, keywords in _WORD_CUES.items():
            if not words.isdisjoint(keywords):
                cue |= word_cue
                break
    if tag == "main":
        return path & ~(FURNITURE | HEADER) | MAIN
    if cue & (ARTICLE | MAIN) and (parent_path | cue) & FURNITURE:
        cue = cue & ~(ARTICLE | MAIN) | ENCLOSED
    return path | cue


class _LeafParser:
    """A lenient HTML parser that tracks open elements to determine each leaf's ancestors."""

    def __init__(self):
        self.leaves: list[Leaf] = []
        self.open = [_Element("", 0, "", True, False)]
        self.open_tags = Counter()
        self.parts: list[tuple[str, _Element]] = []

    def start(self, tag: str, attributes: list[tuple[str, str]]) -> None:
        is_block = self._break_at(tag)
        if tag in VOID_TAGS:
            return
        while is_block and self.open[-1].block_tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.end(self.open[-1].block_tag)
        parent = self.open[-1]
        names = ""
        is_visible = tag not in UNRENDERED_TAGS
        for name, value in attributes:
            if (name := name.lower()) in ("class", "id", "role", "itemprop"):
                names += " " + value.strip("\"'")
            elif name == "hidden" or name == "style" and _DISPLAY_NONE_RE.search(value):
                is_visible = False
        block_tag = parent.block_tag if tag in INLINE_TAGS else tag
        path = _compute_path_bits(parent.path, tag, names)
        in_link = parent.in_link or tag == "a"
        self.open.append(
            _Element(tag, path, block_tag, parent.shown and is_visible, in_link)
        )
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self._break_at(tag)
        while self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def text(self, data: str) -> None:
        if data and self.open[-1].shown:
            decoded = (
                unescape(_DECIMAL_REFERENCE_RE.sub(r"&#\1", data))
                if "&" in data
                else data
            )
            self.parts.append((decoded, self.open[-1]))

    def _break_at(self, tag: str) -> bool:
        if tag in INLINE_TAGS or tag in UNRENDERED_TAGS:
            return False
        if self.parts:
            raw_text = "".join([data for data, _ in self.parts])
            if text := " ".join(raw_text.split()):
                _, dominant_element = max(
                    self.parts, key=lambda part: len(part[0].strip())
                )
                link_chars = sum(
                    len(data.strip()) for data, element in self.parts if element.in_link
                )
                self.leaves.append(
                    Leaf(text, dominant_element.path, min(link_chars / len(text), 1))
                )
            self.parts = []
        return True


def parse_leaves(html: str) -> list[Leaf]:
    """Parse a page's visible text into leaves, decoding entities and collapsing whitespace."""
    parser = _LeafParser()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP_RE.search(html, pos):
        parser.text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            parser.end(tag)
        elif tag:
            attributes = _ATTRIBUTE_RE.findall(markup[3])
            parser.start(tag, attributes)
            if attributes[-1:] == [("/", "")]:
                parser.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    parser.text(html[pos:])
    parser.end("html")
    return parser.leaves


def featurize_leaves(leaves: Sequence[Leaf]) -> np.ndarray:
    """Encode each leaf's path bits, hashed bag of words, length, link density and punctuation."""
    packed_paths = b"".join(
        leaf.path.to_bytes((N_CUES + N_NAMES) // 8, "little") for leaf in leaves
    )
    path_bits = np.unpackbits(np.frombuffer(packed_paths, np.uint8), bitorder="little")
    tokens = TokenizedTexts(
        [leaf.text.encode(errors="replace").lower() for leaf in leaves]
    )
    bucket_ids = tokens.owners * N_WORD_CELLS + (
        tokens.hashes.view(np.int64) & (N_WORD_CELLS - 1)
    )
    term_counts = np.bincount(bucket_ids, minlength=len(leaves) * N_WORD_CELLS).reshape(
        -1, N_WORD_CELLS
    )
    ends_with_punct = np.isin(tokens.data[tokens.ends - 1], list(b".,;:?!"))
    columns = (
        path_bits.reshape(-1, N_CUES + N_NAMES),
        term_counts / (tokens.counts[:, None] + 4),
        np.minimum(np.log1p(tokens.counts) / 2, 2.5) - 1,
        [leaf.link_share for leaf in leaves],
        tokens.per_text(ends_with_punct) / tokens.counts,
        ends_with_punct[tokens.bounds[1:] - 1],
    )
    return np.column_stack(columns).astype(np.float32)
