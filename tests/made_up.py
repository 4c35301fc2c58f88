"""Small synthetic test inputs, including deliberately malformed ones."""

import json

import numpy as np

from topicsieve.models.hashing import HashingModel

from .helpers import at

INVALID_VECTORS = [None, [], [1.0, None], [float("nan"), 0.0], [float("-inf"), 0.0]]

FULL_ARTICLE = """<!DOCTYPE article PUBLIC "-//X//EN" "none.dtd">
<article><front><article-meta>
  <article-id pub-id-type="pmc">PMC1</article-id>
  <article-id pub-id-type="publisher-id">J-1</article-id>
  <article-categories><subj-group><subject>Case Report/Series</subject></subj-group>
  </article-categories>
  <title-group><article-title>On <italic>wet</italic> water</article-title></title-group>
  <contrib-group>
    <contrib><name><surname>Doe</surname><given-names>Sam</given-names></name></contrib>
    <contrib><collab>Water Group</collab></contrib>
  </contrib-group>
  <pub-date pub-type="ppub"><month>5</month><year>2024</year></pub-date>
  <pub-date pub-type="epub"><day>02</day><month>4</month><year>2024</year></pub-date>
</article-meta></front><body>
  <p>Water (H<sub>2</sub>O) is wet.</p><p><bold>Note</bold></p><p>p &lt; 0.05</p>
  <sec><title>Methods</title><p>Deep text.</p></sec>
</body></article>"""


def article(meta: str = "", body: str = "", pmc: str | None = None, subjects=()) -> str:
    if pmc is not None:
        meta = f'<article-id pub-id-type="pmc">{pmc}</article-id>{meta}'
    if subjects:
        subjects_xml = "".join(f"<subject>{subject}</subject>" for subject in subjects)
        meta += f"<article-categories><subj-group>{subjects_xml}</subj-group></article-categories>"
    front = f"<front><article-meta>{meta}</article-meta></front>"
    return f"<article>{front}<body>{body}</body></article>"


def pub_date(year, month, day) -> str:
    return f"<pub-date><year>{year}</year><month>{month}</month><day>{day}</day></pub-date>"


EDGE_CASE_ARTICLES = [
    FULL_ARTICLE,
    FULL_ARTICLE,
    FULL_ARTICLE[:300],
    FULL_ARTICLE + "trailing",
    None,
    " \n",
    "<html><article/></html>",
    "<article>a & b</article>",
    "<article/>",
    '<?xml version="1.0" encoding="ISO-8859-1"?>'
    + article(pmc=" PMC2\n", subjects=["Étude"]),
    article(
        pmc="PMC3", subjects=["A: b=c 100%41", "[x] <i>y</i> / z"], body="<p/><p> </p>"
    ),
    article(
        pmc="PMC4",
        subjects=["[]"],
        meta=pub_date(2023, 2, 30) + pub_date(1500, "02", 28),
    ),
    article(
        pmc="PMC5",
        subjects=["é:" * 200],
        meta=pub_date(2020, "May", 1) + pub_date(0, 1, 1),
    ),
    article(
        pmc="PMC6",
        subjects=["2024"],
        meta=pub_date("9" * 12, 1, 1) + pub_date(99, "+1", 1),
    ),
    article(pmc="PMC7", subjects=["_hidden"], meta="<article-id>x</article-id>" * 2),
    article(
        pmc="PMC8",
        meta="<article-id>x</article-id><article-id/><title-group><article-title/></title-group>"
        "<contrib-group><contrib><anonymous/></contrib>"
        "<contrib><name><given-names>Kim</given-names></name></contrib></contrib-group>"
        "<contrib-group><contrib><collab>The <i>X</i> Team<contrib-group><contrib><name>"
        "<surname>Inner</surname></name></contrib></contrib-group> Ltd</collab></contrib>"
        "<contrib><name><given-names>Kim</given-names></name></contrib></contrib-group>",
        body="<p>one<!-- <p>no</p> -->two<?pi x?> <![CDATA[<b>&amp;]]> &amp;lt;</p>"
        "<sec><title>Outer</title><sec><p>a <list><p>nested</p></list> b</p></sec>"
        "<fig><caption><title>No</title><p>caption</p></caption></fig></sec>",
    ),
    article(pmc="PMC9", body="<sec>" * 60 + "<p>deep down</p>" + "</sec>" * 60),
]


def article_files(xml_texts, first_id: int = 0) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_path": f"{file_id}.xml",
            "uploaded_at": at(file_id),
            "xml_text": xml_text,
        }
        for file_id, xml_text in enumerate(xml_texts, first_id)
    ]


def make_qa_file(
    file_id: int, content, collection: str = "c", minute: float | None = None
) -> dict:
    return {
        "file_id": file_id,
        "file_path": f"{file_id}.json",
        "collection_name": collection,
        "uploaded_at": at(file_id if minute is None else minute),
        "json_text": json.dumps(content) if isinstance(content, dict) else content,
    }


def record(record_id: int, doc_id: str, question: str | None, **others) -> dict:
    id_fields = {"record_id": record_id, "collection_name": "c", "doc_id": doc_id}
    return id_fields | {"question": question, "sent_at": at(record_id)} | others


def entry(entry_id: int, embedding, collection: str = "c", **others) -> dict:
    return {
        "entry_id": entry_id,
        "collection_name": collection,
        "doc_id": f"d{entry_id}",
        "doc_text": f"text of {entry_id}",
        "embedding": embedding,
        "meta": None,
        "added_at": at(entry_id),
    } | others


def add(
    add_id: int, doc_id, collection="c", model="m", embedding=(1.0, 0.0), **others
) -> dict:
    return {
        "add_id": add_id,
        "collection_name": collection,
        "doc_id": doc_id,
        "model_name": model,
        "doc_text": f"text of add {add_id}",
        "embedding": embedding,
        "sent_at": at(add_id),
    } | others


def make_tied_entries(count: int = 90) -> list[dict]:
    """Build entries with quantized vectors that produce many distance ties.

    A third of the vectors are duplicates within one collection, and some are invalid.
    """
    quantized_vectors = np.random.default_rng(1).integers(-2, 3, (count, 2)) / 2
    vectors = [
        [0.5, 0.5] if n % 3 == 0 else list(quantized_vectors[n]) for n in range(count)
    ]
    vectors += [*INVALID_VECTORS, [1.0, 0.0, 0.0], [0.0, 0.0]]
    return [
        entry(n, vector, "abcab"[n % 5] if n % 3 else "a")
        for n, vector in enumerate(vectors)
    ]


def make_edge_case_topics() -> list[dict]:
    vectors = [[0.5, 0.5], [-1.0, 0.5], [0.5, 0.5], [0.0, 0.0], [0.0, 1.0, 0.0], [1.0]]
    return [
        {
            "topic_id": topic_id,
            "topic_text": f"Topic{topic_id % 2}: about it",
            "embedding": vector,
        }
        for topic_id, vector in enumerate([*vectors, *INVALID_VECTORS])
    ]


class SelectivelyFailingModel(HashingModel):
    """A ``HashingModel`` that simulates failures by returning None for texts containing ``failure_substring``."""

    def __init__(self, failure_substring: str, name: str = HashingModel.name):
        super().__init__()
        self.refused, self.name = failure_substring, name

    def embed(self, texts: list[str]) -> list:
        text_vector_pairs = zip(texts, super().embed(texts))
        return [
            None if self.refused in text else vector
            for text, vector in text_vector_pairs
        ]
