"""Extraction from small hand-written pages (all hosts and values are made up for the test)."""

import datetime as dt

import pytest

from sabana.plans import pages as P

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")


HDI = (
    "<table class='decoy'><tr><td>a</td><td>b</td><td>c</td></tr></table>"
    "<table class='tabla-datos x'><tr><th>Entidad</th><th>IDH</th><th>Población</th></tr>"
    "<tr><td><a href='#'>Villa Real, D.C.</a></td><td>0,861</td><td>7 400 000</td></tr>"
    "<tr><td>Dos</td><td>celdas</td></tr>"
    "<tr><td>Nota</td><td>-</td><td>-</td><td>4</td></tr>"
    "<tr><td> Ñayo </td><td>n/d</td><td>1 607 489</td></tr>"
    "<tr><td>Total nacional</td><td>0,79</td><td>66 757 335</td></tr></table>"
)


def test_department_table_keeps_three_cell_rows(spark):
    old = "<table class='tabla-datos'><tr><td>Old</td><td>0,1</td><td>1</td></tr></table>"
    df = pages(spark, [("https://wiki.example.org/wiki/Anexo:Departamentos_por_IDH", T0, old),
                       ("https://wiki.example.org/wiki/Anexo:Departamentos_por_IDH", T1, HDI)])
    got = sorted(tuple(r) for r in P.extract_department_hdi(df).collect())
    assert got == [("Total nacional", 0.79, 66757335), ("Villa Real, D.C.", 0.861, 7400000), ("Ñayo", None, 1607489)]


CHART = """<html><body><script src='x.js'></script><script>
new Chart(c, {data: {labels: ['Mata','Ñagua', "Villa Real D.C."],
 datasets: [{label: '2023', data: [32.9,44.7,49.4,],}, {label: '2024', data: [31.9, 47.3],}]}});
</script></body></html>"""


def test_poverty_link_and_series(spark):
    page = "<iframe src='/v/otro/index.html'></iframe><iframe width='1' src='/visualizaciones/grafico-pobreza-departamental/index.html'></iframe>"
    df = pages(spark, [
        ("https://stats.example.gov/estadisticas/pobreza-monetaria", T0, page),
        ("https://stats.example.gov/visualizaciones/grafico-pobreza-departamental/index.html", T0, CHART),
    ])
    link = P.extract_poverty_chart_link(df)
    assert [tuple(r) for r in link.collect()] == [(
        "https://stats.example.gov/estadisticas/pobreza-monetaria",
        "https://stats.example.gov/visualizaciones/grafico-pobreza-departamental/index.html",
    )]
    pov = sorted(tuple(r) for r in P.extract_department_poverty(df, link).collect())
    assert pov == [("Mata", 32.9, 31.9), ("Villa Real D.C.", 49.4, None), ("Ñagua", 44.7, 47.3)]


def test_municipality_population(spark):
    index = (
        "<div class='bloque-depto'><h3> Momo </h3><ul class='lista-municipios'>"
        "<li><a href='https://m.example.com/momo/a'> Alfa </a></li><li><a href=' https://m.example.com/momo/b '>Beta</a></li>"
        "<li><a href='https://m.example.com/momo/c'>Gama</a></li></ul></div>"
        "<div class='bloque-depto'><h3>Otro</h3><ul class='lista-municipios'><li><a href='https://m.example.com/otro/a'>Alfa</a></li></ul></div>"
    )
    df = pages(spark, [
        ("https://m.example.com/municipios", T0, index),
        ("https://m.example.com/momo/a", T0, "<div class='bloque'>Altitud 2.990 m</div><div class='bloque'><p>Población 1.841</p></div><div class='bloque'>Población 9</div>"),
        ("https://m.example.com/momo/b", T0, "<div class='bloque'>Sin datos</div>"),
        ("https://m.example.com/otro/a", T0, "<div class='bloque'>Población 12 345</div>"),
    ])
    got = sorted(tuple(r) for r in P.extract_municipality_population(df).collect())
    assert got == [
        ("Momo", "Alfa", "https://m.example.com/momo/a", 1841),
        ("Momo", "Beta", "https://m.example.com/momo/b", None),
        ("Momo", "Gama", "https://m.example.com/momo/c", None),
        ("Otro", "Alfa", "https://m.example.com/otro/a", 12345),
    ]


def test_brand_headings_last_wins(spark):
    html = ("<h2>Marcas</h2><h3>Alemania</h3><p>x</p><ul><li> Ropi Motors </li><li>Cumara</li></ul>"
            "<h3>Sin lista</h3><h3>Estados Unidos</h3><ul><li> CUMARA </li></ul>")
    df = pages(spark, [("https://c.example.com/coches/marcas-por-pais/", T0, html)])
    got = dict((r.brand, r.country) for r in P.extract_brand_countries(df).collect())
    assert got == {"ropi motors": "alemania", "cumara": "estados unidos"}


def test_cards_and_prices(spark):
    p1 = ("<article class='card aviso-auto'><meta itemprop='name' content=' Nibovi Bérá '><span class='precio-valor'>$81.990.000</span><a href='/d/1'>v</a></article>"
          "<article class='aviso-auto card'><meta itemprop='name' content='Lemóni Pimó'><span class='precio-valor'> us$45.000 </span></article>"
          "<article class='card'><meta itemprop='name' content='no card'></article>"
          "<a class='pag-siguiente' href='/carros?pagina=2'>»</a>")
    p2 = "<article class='card aviso-auto'><meta itemprop='name' content='nibovi bérá'><span class='precio-valor'>$1</span></article><article class='card aviso-auto'></article>"
    df = pages(spark, [("https://a.example.com/carros?pagina=2", T0, p2), ("https://a.example.com/carros?pagina=1", T0, p1)])
    cards = P.extract_price_cards(df)
    got = sorted(tuple(r) for r in cards.collect())
    assert got[0] == ("https://a.example.com/carros?pagina=1", 1, "Nibovi Bérá", "$81.990.000", "https://a.example.com/d/1", "https://a.example.com/carros?pagina=2")
    assert got[1][1:5] == (2, "Lemóni Pimó", "us$45.000", None)
    assert got[3] == ("https://a.example.com/carros?pagina=2", 2, None, None, None, None)
    prices = {r.key: (r.price_clean, r.currency) for r in P.new_car_prices(cards).collect()}
    assert prices == {"nibovi bérá": (81990000, "COP"), "lemóni pimó": (45000, "USD")}


@pytest.mark.parametrize("html", [None, "", "<div><p>unclosed"])
def test_parser_tolerates_broken_pages(html):
    from sabana.sources.html import parse

    parse(html).find_all("div")
