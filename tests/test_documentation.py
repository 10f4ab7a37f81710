from pathlib import Path

from starsift.queries.catalog import discover_analyses


def test_docs_list_every_analysis_with_current_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text("utf-8")
    rows = markdown.replace(" †", "").splitlines()
    expected = [
        f"| `{name}` | {job.__doc__.splitlines()[0]} |"
        for name, job in discover_analyses().items()
    ]
    assert [row for row in expected if row not in rows] == []
