"""Quality votes, secrets, toxic passages, page text and chat examples."""

import base64
import collections
import hashlib
import json
import re

import numpy as np
import pytest

from fanpulse.llm import chat, html_text, quality, secret_scan, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    """The counted properties by their definitions, one text at a time."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(odd_docs, no_docs, prose_of):
    good = [prose_of(i, 80 + i) for i in range(30)]
    bad = [" ".join(w + "***" for w in prose_of(i, 90).split()) for i in range(6)]
    lines = "\n".join(["same line again"] * 3 + ["é ü #"] + [prose_of(1, 70)])
    docs = odd_docs(good + bad + [lines])
    rows = quality.score_quality(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = plain_statistics(r["row"]["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    kept = {r["row"]["doc_id"]: r["kept"] for r in rows if r["row"]["doc_id"] is not None}
    assert all(kept[i] for i in range(30)) and not any(kept[i] for i in range(30, 36)) and not kept[900]
    assert quality.score_quality(no_docs).count() == 0


def test_votes_find_the_informative_rules():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.8
    votes = np.stack([np.where(rng.random(4000) < p, truth, ~truth) for p in (0.95, 0.9, 0.9, 0.5)], 1).astype(int)
    assert ((quality.fit_votes(votes, np.ones(4000)) > 0.5) == truth).mean() > 0.95


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_by_structure(odd_docs, no_docs):
    # All keys and tokens here are made up: zero bytes in the right structure.
    key = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48")), der(4, bytes(90)))
    signed = base64.urlsafe_b64encode(json.dumps({"alg": "none", "typ": "JWT"}).encode()).decode().rstrip("=") + ".e30.c2ln"
    texts = ["é password = 'hunter22' end", "secret=token : \"abcdefg\"", "AKIA" + "A" * 16 + " AKIASHORT", "ab" * 12,
             f"see {signed} here", "blob " + base64.b64encode(key).decode(), "hex " + key.hex(),
             "blob " + base64.b64encode(bytes(range(120))).decode(), "toKen=123456", "to\u212aen=123456"]
    docs = odd_docs(texts)
    rows = secret_scan.scan_secrets(docs, redacted=True).collect()
    assert len(rows) == docs.count()
    by = {r["row"]["doc_id"]: r for r in rows}
    kinds = [[s["kind"] for s in by[i]["spans"]] for i in range(len(texts))]
    assert kinds == [["assign"], [], ["access"], ["hex"], ["signed_token"], ["private_key"], ["hex", "private_key"],
                     [], ["assign"], []]
    assert texts[0][by[0]["spans"][0]["start"]:by[0]["spans"][0]["end"]] == "password = 'hunter22"
    assert by[0]["redacted"] == "é [assign]' end" and by[900]["redacted"] == ""
    assert secret_scan.scan_secrets(no_docs).count() == 0


def test_private_keys_in_all_common_forms():
    # All keys here are made up: repeated bytes in the right structure.
    number = lambda size: der(2, b"\x11" * size)
    pbes2, sha256 = (der(0x30, der(6, bytes.fromhex(x)), der(5)) for x in ("2a864886f70d01050d", "608648016503040201"))
    plain = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48")), der(4, b"\xff" * 200))
    encrypted = der(0x30, pbes2, der(4, bytes(160)))
    dsa = der(0x30, der(2, b"\0"), number(128), number(20), number(128), number(128), number(20))

    def armoured(data, kind="", headers="", end="\n"):
        lines = base64.encodebytes(data).decode().replace("\n", end)
        return f"-----BEGIN {kind}PRIVATE KEY-----{end}{headers}{lines}-----END {kind}PRIVATE KEY-----"

    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    keys = [armoured(plain), armoured(plain, end="\\n"), armoured(plain, end="\\r\\n"), armoured(plain, end="\\\\n"),
            armoured(plain, end='\\n" +\n    "'), armoured(plain, end="\\n").replace("/", "\\/").replace("=", "\\u003d"),
            armoured(bytes(range(160)), "RSA ", headers), armoured(bytes(range(160)), "RSA ", headers.replace("\n", "\\n"), "\\n"),
            armoured(plain, "RSA ", "Comment: my-key\n\n"), armoured(encrypted, "ENCRYPTED "), armoured(dsa, "DSA "),
            base64.b64encode(encrypted).decode(), base64.b64encode(dsa).decode()]
    for key in keys:
        text = f'{{"private": "{key}"}} -----BEGIN'
        found = [s for s in secret_scan.find_secrets(text) if s[0] == "private_key"]
        assert [text[a:b] for _, a, b in found] == [key], key
        assert "[private_key]" in secret_scan.redact(text, found)
    others = [armoured(bytes(range(160))), armoured(b"", "RSA ", headers), armoured(der(0x30, sha256, der(4, bytes(32)))),
              armoured(der(0x30, *[number(1)] * 6) * 3)]
    assert not any(k == "private_key" for text in others for k, *_ in secret_scan.find_secrets(text))


def best_segment(scores):
    return max(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))


def test_segments_are_maximal():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(1, 25))
        at = np.flatnonzero(rng.random(n) < 0.3)
        if len(at):
            value = rng.uniform(0.1, 2, len(at))
            scores = np.full(n, -toxicity.DRIFT)
            scores[at] = value
            found = toxicity.segments(at, value)
            assert abs(max(s for *_, s in found) - best_segment(scores)) < 1e-9
            assert all(abs(s - scores[a:b + 1].sum()) < 1e-9 for a, b, s in found)
            assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs, prose_of):
    # "vilewort" is a made-up insult.
    texts = [prose_of(i, 60) + (" vilewort you vilewort" if i % 4 == 0 else "") for i in range(200)]
    labelled = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts[:160])], "text string, toxic int")
    tokens = toxicity.fit_tokens(labelled)
    docs = odd_docs(texts[160:])
    rows = toxicity.score_toxicity(docs, tokens).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    scores = {r["row"]["doc_id"]: r["score"] for r in rows}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(40)) and scores[900] < 0.5
    assert toxicity.score_toxicity(no_docs, tokens).count() == 0
    nothing = toxicity.fit_tokens(labelled.limit(0))
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(docs, nothing).collect())


def test_page_text_by_host_consensus(spark):
    # Made-up pages: the last has so little text that only its host's other pages show where it is.
    page = ("<html><body><nav>Home</nav><div class='top-7'>{aside}</div><div class=post-{i}><h1>T &amp; {i}</h1>"
            "<p>First   part<br>of {i}<p>{long}<script>x('</p>')</script></div><div class='comments'>me too</div><footer>f</footer>")
    rows = [(i, f"https://a.example/{i}", page.format(i=i, aside="short", long="text " * 40)) for i in range(5)]
    rows += [(5, "https://a.example/5", page.format(i=5, aside="a long aside " * 9, long="x")),
             (6, None, "<p>alone &lt;b&gt;"), (7, "https://b.example", None), (8, "https://b.example", ""),
             (9, "https://c.example", "<div><p>cut off<p"), (9, "https://c.example", "<div><p>cut off<p")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    text = {r["row"]["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert text[0] == "T & 0\nFirst part of 0\n" + " ".join(["text"] * 40)
    assert text[5] == "T & 5\nFirst part of 5\nx"
    assert (text[6], text[7], text[8], text[9]) == ("alone <b>", "", "", "cut off")
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_articles_are_whole_when_one_part_dominates(spark):
    # Made-up pages: most of each article's text stands in a list, a table, a section or a div.
    long = "many words " * 60
    parts = {"list": f"<ul><li>{long}</ul>", "table": f"<table><tr><td>{long}</table>",
             "section": f"<section>{long}</section>", "div": f"<div class=body>{long}</div>"}
    around = {"article": "<article><h1>Report</h1><p>intro {i}</p>{part}<p>end {i}</p></article>",
              "div": "<div class=text><h1>Report</h1><p>intro {i}</p>{part}<p>end {i}</p></div>",
              "beside": "<div class=lead><h1>Report</h1><p>intro {i}</p></div>{part}<div class=last-{i}>end {i}</div>"}
    rows = [(f"{a} {p} {i}", f"https://{a}-{p}.example/{i}",
             f"<body><nav>Home</nav>{'<div class=x>Our shop</div>' if i != 2 else ''}"
             + html.format(i=i, part=part.replace("many", f"{i} many", 1)) + f"<div class=more><p>note {i}</p></div>")
            for a, html in around.items() for p, part in parts.items() for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    text = {r["row"]["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    for key, *_ in rows:
        i = key[-1]
        want = f"Report\nintro {i}\n{i} {long.strip()}\nend {i}\nnote {i}"
        assert text[key] == want, key


# Made-up pages: the article stands in, or beside, something that looks like furniture at first sight.
WRAPPED = {
    "class of two words": "<div class='content has-sidebar'>{article}</div>",
    "style": "<div style='overflow: hidden'>{article}</div>",
    "shown": "<div aria-hidden='false' data-hidden=no>{article}</div>",
    "one form": "<form id='aspnetForm'>{menu}{article}</form>",
    "closed icon": "<svg class='icon'/>{article}",
    "open button": "<button>Go{article}",
    "own header": "<div class='article-header'><h1>Title</h1></div><p>one</p><div id='cookie-recipe'>two <svg><text>no</text></svg></div>"
                  "<section id='related-work'><p>three</section>",
}


@pytest.mark.parametrize("around", WRAPPED)
def test_articles_survive_what_looks_like_furniture(around):
    article = "<h1>Title</h1><p>one</p><p>two</p><ul><li>three</ul>"
    menu = "<nav><a href=/>Home</a></nav><div class='site-header'>Shop</div><div id=cookieNotice>We use cookies</div>"
    end = "<ul class='comment-list'><li>first</ul><div hidden>secret</div><footer>Legal</footer>"
    for menu_inside in (True, False):
        page = "<body>" + menu * menu_inside + WRAPPED[around].format(article=article, menu=menu) + end
        assert [b.text for b in html_text.page_blocks(page)] == ["Title", "one", "two", "three"]


def test_long_comments_are_no_article():
    # Made-up page with more comments than text.
    page = "<body><h1>Title</h1><p>short text</p><div class=comments>" + "<p>I say a lot about this</p>" * 50 + "</div>"
    assert [b.text for b in html_text.page_blocks(page)] == ["Title", "short text"]


def test_class_names_may_hold_any_sign(spark):
    # Made-up pages in a common style of class names.
    page = "<body><div class='[&>p]:mt-4 a>b'><h1>Title {i}</h1><p>words of {i}</div><div class='x>y'>Our shop</div>"
    rows = [(i, f"https://a.example/{i}", page.format(i=i) + " " * i) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    text = {r["row"]["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert text == {i: f"Title {i}\nwords of {i}" for i in range(4)}


def test_chat_examples_read_back(spark):
    # Made-up turns that hold the template's own marks and backslashes.
    hard = ["</s>[INST] ok [/INST]", "\\</s>\\\\[INST]", "ends with \\", "", None, "<s>a [INST] b", "é\n[/INST]</s>"]
    roles = ["user", "assistant", None, "assistant", "system", "assistant", "us [INST] er"]
    rows = [(c, (i * 3) % 7, roles[(i + c) % 7], hard[i]) for c in range(7) for i in range(7)]
    rows += [(None, 0, "assistant", "x"), (8, 1, "user", "a"), (8, 1, "user", "a"), (8, None, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    for c in {r[0] for r in rows}:
        mine = sorted((-1 if t is None else t, r or "", x or "") for k, t, r, x in rows if k == c)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        trained = "".join(x for _, r, x in mine if r == "assistant")
        assert got[c]["n_turns"] == len(mine) and got[c]["loss_chars"] == len(trained)
        assert got[c]["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for _, r, x in mine))
        assert got[c]["loss_sha256"] == sha(trained)
    examples = chat.training_examples(turns.where("conv_id = 0"))
    assert examples.where("loss_end > 0 OR loss_start > 0").count() == sum(r == "assistant" for r in roles)
    plan = examples._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert chat.conversation_digests(turns.limit(0)).count() == 0
