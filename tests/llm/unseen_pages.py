"""Synthetic held-out HTML pages for evaluating the block classifier. Do not use them for training or tuning."""

TITLE = "Orchard owners try a forgotten pear"
TEXT = [
    "Three farms in the valley have planted a pear that was last sold at the market some ninety years ago.",
    "The trees flower late, which keeps them safe from the frosts that ruined two of the last five harvests.",
    "Growers expect the first fruit in four years, and a cider maker has already offered to buy all of it.",
    "Not everyone is convinced. The pear bruises easily and keeps for no more than a fortnight in a cold store.",
]
STEPS = [
    "Dig a hole twice as wide as the roots",
    "Water well in the first summer",
    "Prune only in winter",
]
QUOTE = "My grandmother had one behind the barn, and nothing has tasted like it since."

_A, _B, _C, _D = (f"<p>{text}</p>" for text in TEXT)
_STEP_ITEMS = "".join(f"<li>{step}</li>" for step in STEPS)
_NAV_LABELS = ("Front page", "Farming", "Weather", "Markets", "Letters")
_INLINE_NAV = " | ".join(
    f'<a href="/{number}">{name}</a>' for number, name in enumerate(_NAV_LABELS)
)
_LIST_NAV = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">{name}</a></li>'
        for number, name in enumerate(_NAV_LABELS)
    )
    + "</ul>"
)
_READER_COMMENT = "<p>We tried this on our own land and lost half of the trees to voles in the very first winter.</p>"
_LEGAL_NOTICE = "Valley Press Ltd is registered in the county. No part of this site may be copied without leave."

# Maps each layout name to its HTML and the expected article text blocks.
UNSEEN_PAGES = {
    "table layout": (
        f"""<table width="100%"><tr><td colspan="2">{_INLINE_NAV}<tr><td width="150">{_LIST_NAV}<td><h2>{TITLE}</h2>{_A}{_B}{_C}
        <tr><td colspan="2"><font size="1">Last updated in May. <a href="/mail">Webmaster</a></font></table>""",
        [TITLE, *TEXT[:3]],
    ),
    "manual": (
        f"""<div role="navigation">{_LIST_NAV}</div><div class="breadcrumbs">{_INLINE_NAV}</div><div role="main"><h1>{TITLE}</h1>
        {_A}<ol>{_STEP_ITEMS}</ol>{_B}<pre>spacing = 4 metres</pre>{_D}</div><div role="contentinfo">{_LEGAL_NOTICE}</div>""",
        [TITLE, TEXT[0], *STEPS, TEXT[1], "spacing = 4 metres", TEXT[3]],
    ),
    "blog": (
        f"""<header class="masthead">{_LIST_NAV}</header><main><article class="hentry"><header class="entry-header">
        <h1>{TITLE}</h1></header><div class="entry-content">{_A}<blockquote><p>{QUOTE}</p></blockquote>{_B}{_C}</div>
        <footer class="entry-meta">Filed under {_INLINE_NAV}</footer></article><div id="disqus_thread">{_READER_COMMENT * 2}</div>
        </main><div class="widget-area"><h2>Archives</h2>{_LIST_NAV}</div><footer>{_LEGAL_NOTICE}</footer>""",
        [TITLE, TEXT[0], QUOTE, *TEXT[1:3]],
    ),
    "newspaper": (
        f"""<div class="consent-modal"><p>We and our partners store data on your device.</p>
        <button>Accept</button></div>
        <nav>{_LIST_NAV}</nav><div class="story"><h1 class="story__headline">{TITLE}</h1><div class="share-tools">{_INLINE_NAV}
        </div><div class="story__body">{_A}{_B}<div class="newsletter-promo"><p>Get the farming briefing every morning.
        </p></div>{_C}<div class="advertisement">Tractors at half price</div>{_D}</div></div>
        <section class="most-read"><h2>Most read</h2>{_LIST_NAV}</section><div class="legal">{_LEGAL_NOTICE}</div>""",
        [TITLE, *TEXT],
    ),
    "generated names": (
        f"""<div id="root"><div class="css-1qx9"><div class="css-k2">{_INLINE_NAV}</div></div><div class="css-88a"><div>
        <h1>{TITLE}</h1></div>{"".join(f'<div class="css-p0"><span>{text}</span></div>' for text in TEXT)}</div>
        <div class="css-z7">{_LIST_NAV}<div>2021 Valley Press</div></div></div>""",
        [TITLE, *TEXT],
    ),
    "utility classes": (
        f"""<div class="flex justify-between p-4">{_LIST_NAV}</div><div class="grid grid-cols-3"><div class="col-span-2">
        <h1 class="text-3xl">{TITLE}</h1><section>{_A}{_B}</section><section><h2>Doubts</h2>{_D}<ul>{_STEP_ITEMS}</ul>
        </section></div><aside class="col-span-1"><p>{QUOTE}</p></aside></div><footer class="mt-8">{_LEGAL_NOTICE}</footer>""",
        [TITLE, *TEXT[:2], "Doubts", TEXT[3], *STEPS],
    ),
    "page in a form": (
        f"""<form id="aspnetForm"><div id="ctl00_header">{_LIST_NAV}</div><div id="ctl00_content"><h1>{TITLE}</h1>
        {_A}{_B}{_C}{_D}</div><div id="ctl00_footer">{_LEGAL_NOTICE}</div></form>""",
        [TITLE, *TEXT],
    ),
    "bare": (f"<h1>{TITLE}</h1>{_A}{_B}{_C}<hr>{_INLINE_NAV}", [TITLE, *TEXT[:3]]),
}
