"""Pages written by hand in layouts and with names that the training pages don't have.

``ARTICLE`` is the text that every page's main part holds; all of it is made up for the tests.
"""

TITLE = "River towns weigh new flood walls"
PARAGRAPHS = [
    "The council met on Tuesday to hear from engineers, who said the old walls would not hold another winter like the last one.",
    "Residents asked who would pay, and whether the work could begin before the autumn rains reach the upper valley.",
    "Costs",
    "A first estimate puts the price at forty million, of which the region would carry two thirds; the rest falls to the towns.",
    "Work is expected to take three years, said the chief engineer, and the bridges will stay open throughout.",
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])

_P = "".join(f"<h3>{p}</h3>" if p == "Costs" else f"<p>{p}</p>" for p in PARAGRAPHS)
_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "Region", "Sport", "Weather", "Archive"))
_MOST = "".join(f'<li><a href="/{k}">{w}</a></li>' for k, w in enumerate(["Ferry returns to service", "School bus routes change", "Market hall reopens"]))
_SAID = [("Mara", "About time somebody looked at those walls."), ("Tom K.", "And who asked the people downstream? Nobody did."), ("Ines", "Good report, thanks.")]


def _comments(item: str, name: str, body: str) -> str:
    return "".join(f"<{item}><{name}>{who}</{name.split()[0]}><{body}>{text}</{body.split()[0]}></{item.split()[0]}>" for who, text in _SAID)


PAGES = {
    "news": f"""<body><div class="zk-top"><ul>{_LINKS}</ul></div><div class="zk-lead"><h1>{TITLE}</h1>{_P}</div>
        <div class="zk-most"><h4>Most read</h4><ul>{_MOST}</ul></div>
        <div class="zk-talk"><h4>3 readers wrote</h4>{_comments('div class="zk-one"', "b", "p")}</div>
        <div class="zk-end"><p>© 2026 Valley Courier. All rights reserved.</p></div></body>""",
    "table": f"""<table width="900"><tr><td colspan="3"><a href="/">Valley Courier</a></td></tr><tr><td><a href="/a">Home</a><br><a href="/b">Region</a><br>
        <a href="/c">Sport</a></td><td><h1>{TITLE}</h1>{_P}</td><td><a href="/x">Ferry returns to service</a></td></tr>
        <tr><td colspan="3">© 2026 Valley Courier</td></tr></table>""",
    "deep": f"""<div id="r0"><div class="q1"><div class="q2"><a href="/">Courier</a> <a href="/in">Sign in</a></div></div><div class="q3"><div class="q4"><div class="q5">
        <h1>{TITLE}</h1><div class="q6">{_P}</div></div></div><div class="q7"><ul>{_MOST}</ul></div></div><div class="q8"><a href="/i">Imprint</a> <a href="/p">Privacy</a></div></div>""",
    "sections": f"""<section class="aa"><ul>{_LINKS}</ul></section><section class="bb"><h1>{TITLE}</h1>{_P}</section>
        <section class="cc"><h2>Read on</h2><ul>{_MOST}</ul></section><section class="dd"><a href="/t">Terms</a></section>""",
    "notice": f"""<div class="x9"><p>We use small files to remember you.</p><button>Fine</button></div><div class="x1"><ul>{_LINKS}</ul></div>
        <div class="x2"><h1>{TITLE}</h1>{_P}</div><div class="x3"><a href="/">Back to top</a></div>""",
    "semantic": f"""<header><nav><ul>{_LINKS}</ul></nav></header><main><article><h1>{TITLE}</h1>{_P}</article><aside><h3>Most read</h3><ul>{_MOST}</ul></aside></main>
        <footer><p>© 2026 Valley Courier</p></footer>""",
    "replies": f"""<div class="m"><h1>{TITLE}</h1>{_P}</div><ol class="w">{_comments("li", "em", "p")}</ol><div class="e"><a href="/i">Imprint</a></div>""",
    "flat": f"""<ul>{_LINKS}</ul><h1>{TITLE}</h1>{_P}<ul>{_MOST}</ul><p><a href="/i">Imprint</a> | <a href="/p">Privacy</a></p>""",
    "form": f"""<div class="k1"><form><label>Search</label><input><button>Go</button></form></div><div class="k2"><h1>{TITLE}</h1>{_P}</div>
        <div class="k3"><form><label>Your address</label><input><button>Subscribe</button></form></div>""",
    "columns": f"""<div class="g"><div class="g1"><ul>{_LINKS}</ul></div><div class="g2"><h1>{TITLE}</h1>{_P}</div>
        <div class="g3"><h4>Elsewhere</h4><ul>{_MOST}</ul></div></div><div class="h">© 2026</div>""",
}
