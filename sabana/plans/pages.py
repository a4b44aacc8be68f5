"""Structured extraction from cached web pages.

Pages are rows of a ``(url, fetched_at, html)`` table.  Each job keeps the
latest fetch per url, parses the pages it needs inside Spark tasks
(``mapInPandas`` with the standard-library HTML parser) and leaves number
parsing and joins to native expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabana.functions.numbers import all_digits, decimal_comma, grouped_integer
from sabana.functions.text import lower_trim
from sabana.sources import html as H
from sabana.sources.files import spread

HDI_PAGE = "/wiki/Anexo:Departamentos_por_IDH"
POVERTY_PAGE = "/estadisticas/pobreza-monetaria"
POVERTY_CHART_MARKER = "grafico-pobreza-departamental"
MUNICIPALITY_INDEX = "/municipios"
BRAND_PAGE = "/coches/marcas-por-pais/"
LISTING_PAGES = "/carros?pagina="


def latest(pages: DataFrame) -> DataFrame:
    """One row per url: the html of its most recent fetch."""
    return pages.groupBy("url").agg(
        F.max_by("html", "fetched_at").alias("html"), F.max("fetched_at").alias("fetched_at")
    )


# ---------------------------------------------------------------- department HDI


def _table_rows(table_class: str, n_cells: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for url, html in zip(b["url"], b["html"]):
                doc = H.parse(html)
                table = doc.find("table", classes=(table_class,))
                if table is None:
                    continue
                for tr in table.find_all("tr"):
                    tds = [c for c in tr.elements() if c.tag == "td"]
                    if len(tds) != n_cells or any(c.tag == "th" for c in tr.elements()):
                        continue
                    out.append([url] + [c.text().strip() for c in tds])
            yield pd.DataFrame(out, columns=["url"] + [f"c{i}" for i in range(1, n_cells + 1)])

    return run


def extract_department_hdi(pages: DataFrame, url_suffix: str = HDI_PAGE, table_class: str = "tabla-datos") -> DataFrame:
    """Department name, HDI and population from the first data table.

    Only rows of exactly three ``<td>`` cells are kept; a cell that does not
    parse gives null.
    """
    src = latest(pages.where(F.col("url").endswith(url_suffix))).select("url", "html")
    cells = src.mapInPandas(_table_rows(table_class, 3), "url string, c1 string, c2 string, c3 string")
    return cells.select(
        F.col("c1").alias("entidad"),
        decimal_comma(F.col("c2")).alias("idh"),
        grouped_integer(F.col("c3"), dots=False).alias("poblacion"),
    )


# ---------------------------------------------------------------- poverty chart


def _first_iframe(marker: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for url, html in zip(b["url"], b["html"]):
                doc = H.parse(html)
                src = None
                for fr in doc.find_all("iframe"):
                    s = fr.attrs.get("src")
                    if s and marker in s:
                        src = H.resolve(url, s)
                        break
                out.append((url, src))
            yield pd.DataFrame(out, columns=["page_url", "chart_url"])

    return run


def extract_poverty_chart_link(
    pages: DataFrame, url_suffix: str = POVERTY_PAGE, marker: str = POVERTY_CHART_MARKER
) -> DataFrame:
    """The src of the first iframe carrying ``marker``, resolved against the page url."""
    src = latest(pages.where(F.col("url").endswith(url_suffix))).select("url", "html")
    return src.mapInPandas(_first_iframe(marker), "page_url string, chart_url string")


def _first_script(keyword: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for url, html in zip(b["url"], b["html"]):
                doc = H.parse(html)
                text = None
                for sc in doc.find_all("script"):
                    t = sc.text()
                    if keyword in t:
                        text = t
                        break
                out.append((url, text))
            yield pd.DataFrame(out, columns=["url", "script"])

    return run


def _number_array(script, label: str):
    """Numbers of the ``data: [...]`` array following ``label: '<label>'``."""
    body = F.regexp_extract(script, rf"(?s)label\s*:\s*['\"]{label}['\"].*?data\s*:\s*\[(.*?)\]", 1)
    items = F.transform(F.split(body, ","), lambda x: F.trim(x))
    items = F.filter(items, lambda x: x != "")
    return F.transform(items, lambda x: x.try_cast("double"))


def extract_department_poverty(pages: DataFrame, chart_urls: DataFrame, years: tuple[str, str] = ("2023", "2024")) -> DataFrame:
    """Department labels zipped with each year's poverty series from the chart script."""
    targets = chart_urls.where(F.col("chart_url").isNotNull()).select(F.col("chart_url").alias("url")).distinct()
    lp = latest(pages.join(F.broadcast(targets), "url", "left_semi")).select("url", "html")
    scripts = lp.mapInPandas(_first_script("labels"), "url string, script string")
    labels_body = F.regexp_extract(F.col("script"), r"(?s)labels\s*:\s*\[(.*?)\]", 1)
    labels = F.regexp_extract_all(labels_body, F.lit(r"['\"]([^'\"]*)['\"]"), 1)
    arrays = scripts.select(
        labels.alias("labels"), *[_number_array(F.col("script"), y).alias(f"y{y}") for y in years]
    )
    z = arrays.select(F.posexplode("labels").alias("i", "departamento"), *[f"y{y}" for y in years])
    return z.select(
        "departamento",
        *[F.try_element_at(F.col(f"y{y}"), F.col("i") + 1).alias(f"pobreza_{y}") for y in years],
    )


# ---------------------------------------------------------------- municipalities


def _index_links(block_class: str, list_class: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for url, html in zip(b["url"], b["html"]):
                doc = H.parse(html)
                for block in doc.find_all("div", classes=(block_class,)):
                    h3 = block.find("h3")
                    dept = h3.text().strip() if h3 is not None else None
                    for ul in block.find_all("ul", classes=(list_class,)):
                        for a in ul.find_all("a"):
                            href = a.attrs.get("href")
                            out.append((dept, a.text().strip(), href.strip() if href is not None else None))
            yield pd.DataFrame(out, columns=["departamento", "municipio", "url"])

    return run


def _block_text(block_class: str, keyword: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for url, html in zip(b["url"], b["html"]):
                doc = H.parse(html)
                text = None
                for div in doc.find_all("div", classes=(block_class,)):
                    t = div.text()
                    if keyword in t:
                        text = t
                        break
                out.append((url, text))
            yield pd.DataFrame(out, columns=["url", "block"])

    return run


def extract_municipality_population(
    pages: DataFrame,
    index_suffix: str = MUNICIPALITY_INDEX,
    block_class: str = "bloque",
    keyword: str = "Población",
) -> DataFrame:
    """Every municipality link of the index with its department and linked population.

    Linked pages are parsed where they lie (a semi-join picks them out of the
    page table); population is null when the page or the block is missing or
    the value is not all digits.
    """
    index = latest(pages.where(F.col("url").endswith(index_suffix))).select("url", "html")
    links = index.mapInPandas(
        _index_links("bloque-depto", "lista-municipios"), "departamento string, municipio string, url string"
    ).select(F.trim("departamento").alias("departamento"), F.trim("municipio").alias("municipio"), F.trim("url").alias("url"))
    links = links.persist()
    wanted = links.select("url").where(F.col("url").isNotNull()).distinct()
    linked = spread(latest(pages.join(wanted, "url", "left_semi")).select("url", "html"))
    blocks = linked.mapInPandas(_block_text(block_class, keyword), "url string, block string")
    pop = blocks.select("url", grouped_integer(F.col("block"), keyword).alias("poblacion"))
    return links.join(pop, "url", "left").select("departamento", "municipio", "url", "poblacion")


# ---------------------------------------------------------------- brands


def _heading_lists():
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for url, html in zip(b["url"], b["html"]):
                doc = H.parse(html)
                pos = 0
                for h3 in doc.find_all("h3"):
                    ul = next((s for s in h3.following_siblings() if s.tag == "ul"), None)
                    if ul is None:
                        continue
                    for li in ul.find_all("li"):
                        pos += 1
                        out.append((li.text().strip(), h3.text().strip(), pos))
            yield pd.DataFrame(out, columns=["brand", "country", "pos"])

    return run


def extract_brand_countries(pages: DataFrame, url_suffix: str = BRAND_PAGE) -> DataFrame:
    """Each brand with the country heading above its list; the last heading wins."""
    src = latest(pages.where(F.col("url").endswith(url_suffix))).select("url", "html")
    items = src.mapInPandas(_heading_lists(), "brand string, country string, pos long")
    keyed = items.select(lower_trim(F.col("brand")).alias("brand"), lower_trim(F.col("country")).alias("country"), "pos")
    return keyed.groupBy("brand").agg(F.max_by("country", "pos").alias("country"))


# ---------------------------------------------------------------- listing cards


def _cards(card_classes: tuple[str, ...], next_class: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for url, html in zip(b["url"], b["html"]):
                doc = H.parse(html)
                nxt = doc.find("a", classes=(next_class,))
                next_url = H.resolve(url, nxt.attrs.get("href")) if nxt is not None and nxt.attrs.get("href") is not None else None
                for i, art in enumerate(doc.find_all("article", classes=card_classes), start=1):
                    meta = art.find("meta", itemprop="name")
                    span = art.find("span", classes=("precio-valor",))
                    a = art.find("a")
                    title = H.clean(meta.attrs.get("content")) if meta is not None else None
                    price = H.clean(span.text()) if span is not None else None
                    href = a.attrs.get("href") if a is not None else None
                    detail = H.resolve(url, href) if href is not None else None
                    out.append((url, i, title, price, detail, next_url))
            yield pd.DataFrame(
                out, columns=["page_url", "position", "title", "price_raw", "detail_url", "next_url"]
            ).astype({"position": "int32"})

    return run


def extract_price_cards(pages: DataFrame, marker: str = LISTING_PAGES) -> DataFrame:
    """One row per listing card of every listing page, with the page's next link."""
    src = spread(latest(pages.where(F.col("url").contains(marker))).select("url", "html"))
    return src.mapInPandas(
        _cards(("card", "aviso-auto"), "pag-siguiente"),
        "page_url string, position int, title string, price_raw string, detail_url string, next_url string",
    )


def next_links(pages: DataFrame, marker: str = LISTING_PAGES) -> DataFrame:
    """page_url and next_url of every listing page, also of one without cards."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for url, html in zip(batch["url"], batch["html"], strict=True):
                link = H.parse(html).find("a", classes=("pag-siguiente",))
                href = link.attrs.get("href") if link is not None else None
                found.append((url, None if href is None else H.resolve(url, href)))
            yield pd.DataFrame(found, columns=["page_url", "next_url"])

    src = spread(latest(pages.where(F.col("url").contains(marker))).select("url", "html"))
    return src.mapInPandas(links, "page_url string, next_url string")


def page_number(url_col) -> "F.Column":
    """The ``pagina`` query value of a listing url as an integer."""
    return F.regexp_extract(url_col, r"[?&]pagina=(\d+)", 1).try_cast("int")


def new_car_prices(cards: DataFrame) -> DataFrame:
    """Price table keyed by lower-case title; the first card (page, position) wins.

    Currency is USD when the price text starts with ``us``, else COP; the
    amount is every digit of the price text.
    """
    t = cards.select(
        lower_trim(F.col("title")).alias("key"),
        lower_trim(F.col("price_raw")).alias("p"),
        page_number(F.col("page_url")).alias("page"),
        "position",
    ).where(F.col("key").isNotNull())
    priced = t.select(
        "key",
        all_digits(F.col("p")).alias("price_clean"),
        F.when(F.col("p").startswith("us"), F.lit("USD")).otherwise(F.lit("COP")).alias("currency"),
        "page",
        "position",
    )
    first = priced.groupBy("key").agg(
        F.min_by(F.struct("price_clean", "currency"), F.struct("page", "position")).alias("v")
    )
    return first.select("key", "v.price_clean", "v.currency")
