"""Layouts of web pages whose class names speak of other parts. All pages are made up."""

from quarry.llm import page_text


def test_a_wrapper_beside_a_sidebar_keeps_its_text():
    page = page_text.read_page('<body><div class="layout has-sidebar"><p>The article.</p><div class="left sidebar"><p>Links</p></div></div>'
                               '<div class="site-footer"><p>Imprint</p></div></body>')
    assert [text for _, text, _ in page.blocks] == ["The article."]
