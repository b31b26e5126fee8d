"""Synthetic page templates, handwritten independently of the layouts used to train the default model.

Each page's main text is ``{title}``, ``{lead}`` and the paragraphs in ``{rest}``; ``{body}`` contains all paragraphs.
"""

from random import Random

_WORDS = "the of and radio evening river market council winter garden music history people village road".split()

# Layouts that can mislead headline selection or article boundary detection.
ADVERSARIAL_TEMPLATES = {
    "h1 in the sidebar": "{nav}<article><h1>{title}</h1>{body}</article><aside><h1>{label}</h1>{prose}</aside>{footer}",
    "h1 over the comments": "{nav}<article><h1>{title}</h1>{body}</article>"
    "<section class=comments><h1>{label}</h1>{posts}</section>{footer}",
    "h1 in the footer": "{nav}<div class=story><h1>{title}</h1>{body}</div><footer><h1>{label}</h1>{prose}</footer>",
    "h1 names the site": "<header><h1>{label}</h1></header>{nav}<article><h2>{title}</h2>{body}</article>{footer}",
    "h1 and a tagline": "<div id=header><h1>{label}</h1><p>{line}</p></div>{nav}"
    "<div class=post><h2>{title}</h2>{body}</div>{footer}",
    "qualified body": '{nav}<div><h1>{title}</h1></div><div class="article-body with-ads">{body}</div>{footer}',
    "names run together": "<div id=mainmenu>{links}</div><div id=maincontent><h1>{title}</h1>{lead}"
    "<div class=adbox>{line}</div>{rest}<div class=usercomments>{posts}</div></div><div id=pagefooter>{line}</div>",
    "inline advert": "{nav}<article><h1>{title}</h1>{lead}<ins class=adsbygoogle>{line}</ins>{rest}</article>{footer}",
    "wrapped paragraphs": "{nav}<article><h1>{title}</h1>{wrapped}</article>{footer}",
}

# Held-out set: neither the features nor the generated layouts were tuned on these templates.
HELD_OUT_TEMPLATES = {
    "grid": "<div class=navbar>{links}</div><div class=container><div class=row><div class=col-md-8><h1>{title}</h1>"
    "{body}</div><div class='col-md-4 sidebar'><h1>{label}</h1>{prose}{links}</div></div></div>{footer}",
    "blog": "<div id=page><header id=masthead><h1 class=site-title>{label}</h1><h2>{line}</h2>{nav}</header>"
    "<div id=primary><article><header class=entry-header><h1>{title}</h1></header><div class=entry-content>{body}</div>"
    "<footer class=entry-meta>{line}</footer></article><div id=comments><h2>{label}</h2>{posts}</div></div>"
    "<div id=secondary class=widget-area><aside><h1>{label}</h1>{prose}</aside></div>{footer}</div>",
    "manual": "<div class=toc><h1>{label}</h1>{links}</div><div class=document><div class=body role=main><section>"
    "<h1>{title}</h1>{body}</section></div></div><div class=footer>{line}</div>",
    "portal": "<div id=siteheader><h1>{label}</h1></div><div id=leftnav>{links}</div><div id=contentarea>"
    "<h2>{title}</h2>{body}</div><div id=rightsidebar>{prose}</div><div id=sitefooter>{line}</div>",
    "dialog first": "<div role=dialog><h1>{label}</h1>{prose}<button>OK</button></div>{nav}"
    "<main><h1>{title}</h1>{body}</main>{footer}",
    "teasers": "{nav}<main><article><h1>{title}</h1>{body}</article><section class=related><article>"
    "<h1><a href=/>{label}</a></h1>{prose}</article><article><h1><a href=/>{label}</a></h1>{prose}</article></section>",
    "components": "<site-header>{nav}</site-header><main><x-story><h1>{title}</h1>{wrapped}</x-story></main>"
    "<aside>{prose}</aside>{footer}",
    "sign-up inside": "{nav}<div class=entry><h1>{title}</h1>{lead}<div class=newsletterbox><h1>{label}</h1>"
    "<p>{line}</p><input></div>{rest}</div>{footer}",
    "sidebar first": "<div class='layout no-ads'><aside><h2>{label}</h2>{prose}{prose}</aside>"
    "<section><h2>{title}</h2>{body}</section></div>{footer}",
    "hero": "{nav}<main><section class=hero><div><h1>{title}</h1></div></section><div class=promo>{line}</div>"
    "<section><div class=prose>{body}</div></section></main><section id=replies>{posts}</section>{footer}",
}


def render_template(template: str, seed: int) -> tuple[str, str]:
    """Render the template with random words and return the HTML and its expected main text."""
    rng = Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices(_WORDS, k=rng.randint(min_words, max_words)))

    title = make_text(3, 9)
    blocks = [
        make_text(*rng.choice([(2, 8), (15, 60), (40, 160)]))
        for _ in range(rng.choice([1, 2, 3, 5, 9]))
    ]
    lead, *rest = (f"<p>{block}</p>" for block in blocks)
    links = (
        f"<ul>{''.join(f'<li><a href=/>{make_text(1, 2)}</a>' for _ in range(5))}</ul>"
    )
    html = template.format(
        title=title,
        lead=lead,
        rest="".join(rest),
        body=lead + "".join(rest),
        wrapped="".join(
            f"<div><div>{paragraph}</div></div>" for paragraph in (lead, *rest)
        ),
        label=make_text(1, 3),
        line=make_text(5, 20),
        prose=f"<p>{make_text(20, 80)}</p>",
        posts="".join(
            f"<div><p>{make_text(10, 90)}</p></div>" for _ in range(rng.randint(1, 6))
        ),
        links=links,
        nav=f"<nav>{links}</nav>",
        footer=f"<footer>&copy; {make_text(4, 20)}</footer>",
    )
    return html, "\n".join([title, *blocks])
