"""Small tables of edge-case rows. All data is synthetic, and much of it is intentionally malformed."""

import random
from datetime import timedelta

from tests.samples import FEED_START, make_page_xml

MARKUP_FRAGMENTS = (
    *(
        "Word",
        "two words",
        " ",
        "  ",
        ".",
        ": ",
        "* ",
        "|",
        "é",
        "𝒜",
        "42",
        "\t",
        "\x0b",
        "\x85",
        " ",
    ),
    *(
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "\nFile:x.png\n",
        "\nA line.\n",
        "\n1. 2.\n",
        "\nno marks\n",
    ),
    *(
        "\n== A ==\n",
        "\n===B===  \n",
        "\n== C ==\r\n",
        "\n==",
        "==",
        "\n====\n",
        "\n== Notes ==\n",
        "\n==\nSee also==",
    ),
    *(
        "{{",
        "}}",
        "{|",
        "|}",
        "{",
        "}",
        "{{a}}",
        "{{a|{{b|{{c}}}}}}",
        "{| x {{y}} |}",
        "{{{1}}}",
        "{|}",
        "{{|}}",
    ),
    *(
        "[[",
        "]]",
        "[",
        "]",
        "[[Alpha]]",
        "[[beta_ two|label]]",
        "[[Gamma#Top]]",
        "[[ delta ]]",
        "[[a|b|c]]",
        "[[]]",
    ),
    *(
        "[[File:x.png|thumb|of [[Alpha]]]]",
        "[[Image:",
        "[[Category:Z]]",
        "[[file:y]]",
        "[[A &amp; B]]",
        "[[Épsilon]]",
    ),
    *(
        "[http://example.org label]",
        "[https://example.org]",
        "[http://",
        "''",
        "'''",
        "'",
        "'s",
    ),
    *(
        "&lt;ref&gt;",
        "&lt;/ref&gt;",
        "&lt;ref name=a/&gt;",
        "&lt;references /&gt;",
        "&lt;!--",
        "--&gt;",
        "&lt;b&gt;",
    ),
    *(
        "&lt;",
        "&gt;",
        "&quot;",
        "&apos;",
        "&amp;",
        "&amp;lt;",
        "&amp;nbsp;",
        "&",
        "$1",
        "\\",
    ),
)

PROSE_FRAGMENTS = (
    *(
        "The",
        "the",
        "was",
        "Cats",
        "cats",
        "boxes",
        "cities",
        "ies",
        "glass",
        "bus",
        "went",
        "saw",
        "ox",
        "oxen",
        "be",
    ),
    *(
        "1,000",
        "3.14",
        "-5",
        "10-20",
        ".5",
        "1.",
        "1e5f",
        "2l",
        "3rd",
        "abc123",
        "well-known",
        "u.s.",
        "one",
        "٣",
        "½",
    ),
    *(
        "Déjà",
        "Déjà",
        "Straße",
        "Ørn",
        "₣",
        "₳",
        "5㎝",
        "1‒2",
        "it's",
        "'s",
        "a^b`c",
        "中文字",
        "𝒜bc",
        "한글",
    ),
    *(
        " ",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        ".",
        "..",
        ", ",
        "File:",
        "|",
        "[[",
        "+",
    ),
)

TITLES = (
    *(
        "Alpha",
        "alpha",
        "Beta two",
        "beta_two",
        "Gamma",
        "Delta",
        "Épsilon",
        "épsilon",
        "A &amp; B",
        "",
        " ",
        "_",
    ),
    *(
        "X (Disambiguation)",
        "Help:a",
        "FILE:a",
        "Draft:a",
        "Template:a",
        "Wikipedia:a",
        "Category:a",
        " Help:a",
    ),
    *(f"Page {number}" for number in range(40)),
)

IDS = (
    "",
    "x",
    " 7",
    "7\n",
    "1.0",
    "٣",
    "+8",
    "-9",
    "007",
    "9223372036854775807",
    "9223372036854775808",
)

TIMESTAMPS = (
    *("2024-03-01T12:00:00Z", "2024-02-29T23:59:59Z", "1999-12-31T00:00:00Z"),
    *(
        "2023-02-29T00:00:00Z",
        "2024-03-01 12:00:00",
        "2024-03-01T25:00:00Z",
        "2024-3-1T12:00:00Z",
        "",
    ),
)

MALFORMED_RECORDS = (
    None,
    "",
    "<page></page>",
    "<page><id>5</id><text>Lead.\n==A==\nNo title.</text></page>",
    "<page><title>No id</title><text>Lead.\n==A==\nBody.</text></page>",
    '<page><title>Closed</title><id>6</id><text bytes="0" /></page>',
    "<page><title>Second</title><id>6</id><text/><text>Lead.\n==A==\nBody.</text></page>",
    "<page><title>Two</title><id>6</id><text>No heading.</text><text>Lead.\n==A==\nBody.</text></page>",
    "<page><title>Open</title><id>7</id><text>Lead.\n==A==\nBreaks off",
    "<page><title>Area</title><id>8</id><textarea>x</textarea><text\n>Lead.\n==A==\nBody.</text></page>",
    "<page><title>Early</title><id>8</id></text><text>Lead.\n==A==\nBody.</text></page>",
    "<page><TITLE>Case</TITLE><ID>9</ID><TEXT>Lead.\n==A==\nBody.</TEXT></page>",
    make_page_xml(
        10,
        "Comment",
        "No heading.",
        extra="<comment>\n== Heading == [[In comment]]</comment>",
    ),
    make_page_xml(11, "First line", "== A ==\nLead.\n== B ==\nBody."),
    make_page_xml(
        12, "Deep", "Lead" + "{{a|{|b" * 30 + "|}}}" * 30 + ".\n== A ==\nBody."
    ),
    make_page_xml(13, "Empty", ""),
)

LEMMA_FORMS = (
    *(
        ("was", "be", "AUX"),
        ("went", "go", "VERB"),
        ("cats", "cat", "NOUN"),
        ("cats", "cat", "NOUN"),
    ),
    *(
        ("saw", "see", "VERB"),
        ("saw", "Saw", "NOUN"),
        ("boxes", None, "NOUN"),
        ("Cities", "city", None),
    ),
    *(
        ("oxen", "ox", "NOUN"),
        ("ox", "bovine", "NOUN"),
        ("one", "1", "NUM"),
        ("3rd", "third", "ADJ"),
    ),
    *(
        ("bus", "mini bus", "NOUN"),
        ("glass", "the", "NOUN"),
        ("the", "article", "DET"),
        ("known", "", "ADJ"),
    ),
)

STOP_WORDS = ("the", "the", "be", "", "well", "Deja", "10")

TAGGED_WORDS = (
    *(
        ("the", "the", "DET"),
        ("cats", "cat", "NOUN"),
        ("saw", "see", "VERB"),
        ("saw", "saw", "NOUN"),
    ),
    *(
        (".", ".", "PUNCT"),
        ("", "", "X"),
        (None, "x", "NOUN"),
        ("went", None, "VERB"),
        ("oxen", "ox", None),
        None,
    ),
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    records = [*MALFORMED_RECORDS, *(_random_record(rng) for _ in range(400))]
    records += rng.choices(records, k=30)
    return {
        "dump_pages": [
            (3 * i - 50, rng.choice("aAb"), record) for i, record in enumerate(records)
        ],
        "dump_blocks": _random_dump_blocks(
            rng, [record for record in records if record]
        ),
        "articles": [
            _random_article(rng, article_id) for article_id in range(-20, 130)
        ],
        "token_pages": [
            (page_id, "Title", _random_words(rng, 12), _random_words(rng, 60))
            for page_id in range(-20, 100)
        ],
        "page_edits": _random_page_edits(rng),
        "documents": [
            (doc_id, _random_prose(rng), rng.choice(["en", "EN", "", None]))
            for doc_id in range(80)
        ],
        "tagged_sentences": [
            _random_sentence(rng, sentence_id) for sentence_id in range(80)
        ],
        "lemma_forms": list(LEMMA_FORMS),
        "stop_words": [(word,) for word in STOP_WORDS],
    }


def _random_markup(rng: random.Random) -> str:
    links = [f"[[{title}]]" for title in rng.choices(TITLES, k=2)]
    return "".join(
        rng.choices(MARKUP_FRAGMENTS, k=rng.randrange(25)) + links[: rng.randrange(3)]
    )


def _random_record(rng: random.Random) -> str:
    page_id = rng.choice(IDS) if rng.random() < 0.1 else rng.randrange(150)
    extra = f"<timestamp>{rng.choice(TIMESTAMPS)}</timestamp>" * rng.randrange(3)
    if rng.random() < 0.4:
        extra += f'<redirect title="{rng.choice([*TITLES, "Nowhere"])}" />'
    return make_page_xml(
        page_id,
        rng.choice(TITLES),
        f"{_random_markup(rng)}\n== A ==\n{_random_markup(rng)}",
        extra,
    )


def _random_dump_blocks(rng: random.Random, records: list[str]) -> list[tuple]:
    def sample_pages(count: int, separator: str = "\n") -> str:
        return separator.join(rng.choices(records, k=count))

    files = {
        "plain.xml": f"<mediawiki><siteinfo/>\n{sample_pages(60)}\n</mediawiki>",
        "packed.xml.bz2": f"<mediawiki>{sample_pages(60, '')}</mediawiki><mediawiki>{sample_pages(5)}",
        "starts with a page.xml": sample_pages(5),
        "starts inside a page.xml": make_page_xml(900)[3:] + sample_pages(5),
        "_starts inside a page.xml.bz2": make_page_xml(901)[6:] + sample_pages(5),
        ".ends inside a page": sample_pages(5) + make_page_xml(902)[:-1],
        "odd/name=[*].xml": f"</page><page><page></page></page><PAGE></PAGE><page ></page>{sample_pages(3)}<page>",
        "no pages.xml.bz2": "<mediawiki></mediawiki>",
        "not packed.xml.gz": sample_pages(2),
        "": sample_pages(2),
        "très long " * 40: sample_pages(2),
    }
    blocks = []
    for name, text in files.items():
        block_number = rng.randrange(-5000, 5000)
        while text:
            size = rng.choice([0, 1, 3, 40, 500])
            blocks.append((name, block_number, text[:size]))
            text = text[size:]
            block_number = block_number + rng.choice([1, 1, 1, 7, 10**12])
    return rng.sample(blocks, len(blocks))


def _random_prose(rng: random.Random) -> str | None:
    text = "".join(rng.choices(PROSE_FRAGMENTS, k=rng.randrange(40)))
    return (
        text
        if rng.random() < 0.8
        else rng.choice([None, "", "...", " \n", "A sound line."])
    )


def _random_article(rng: random.Random, article_id: int) -> tuple:
    links = rng.choices(
        [*TITLES, "Nowhere", "nowhere_", None], k=rng.choice([0, 0, 1, 1, 2, 8])
    )
    return (
        article_id,
        rng.choice(TITLES),
        _random_prose(rng),
        _random_prose(rng),
        rng.choice([links, links, None]),
    )


def _random_words(rng: random.Random, max_words: int) -> list[str | None] | None:
    vocab = ["<NUMBER>"] * 4 + [
        "a",
        "b",
        "a b",
        "b c",
        "c",
        "A",
        "",
        " ",
        "é",
        "￮",
        "𝒜",
        None,
    ]
    vocab += [f"rare{rng.randrange(60)}" for _ in range(4)]
    return (
        rng.choices(vocab, k=rng.choice([0, 1, 2, max_words]))
        if rng.random() < 0.9
        else None
    )


def _random_page_edits(rng: random.Random) -> list[tuple]:
    leads = ("Same lead.", "Same lead.", "''Same'' lead.", "Cats went.", "")
    edits = []
    for edit_id in rng.sample(range(-100, 900), 400):
        page_id = 5 if rng.random() < 0.4 else rng.randrange(60, 160)
        edited_at = FEED_START + timedelta(
            hours=4 * rng.randrange(30), microseconds=-rng.randrange(2)
        )
        delay = timedelta(seconds=rng.choice([-5, 0, 3600, 3600.000001, 400_000]))
        xml = make_page_xml(
            rng.choice([page_id, 1]),
            "Alpha",
            f"{rng.choice(leads)}\n== A ==\nThe oxen saw [[Gamma]].",
        )
        xml = xml if rng.random() < 0.8 else rng.choice([None, _random_record(rng)])
        edits.append(
            (edit_id, page_id, edited_at, edited_at + delay, rng.random() < 0.1, xml)
        )
    return edits + rng.choices(edits, k=60)


def _random_sentence(rng: random.Random, sentence_id: int) -> tuple:
    tokens = (
        rng.choices(TAGGED_WORDS, k=rng.randrange(8)) if rng.random() < 0.9 else None
    )
    return sentence_id, rng.choice(["train", "train", "test", "Train"]), tokens
