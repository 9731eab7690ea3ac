"""The demo pipeline, and tag rules on arbitrary text compared with Python slicing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparktally.functions import host_tag, metric_tag
from sparktally.operators.sinks import preview_sink
from sparktally.plans.ingest import SUCCEEDED, run_ingestion
from sparktally.sources.tables import inline_source


def test_demo_source_into_console_preview(spark, capsys):
    report = run_ingestion(spark, "demo", inline_source, lambda df: preview_sink(df, ["name"]).collect())
    assert (report.status, report.records) == (SUCCEEDED, 2)
    out = capsys.readouterr().out
    assert "alice" in out and "bob" in out


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=45),
    st.text(alphabet=".ab😀é ", max_size=40),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=30))
def test_tags_cut_code_points_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [(r[0], r[1]) for r in df.select(host_tag("t"), metric_tag("t")).collect()]
    want = [((v or "").split(".")[0][:30], (v or "")[:30].replace(".", "_")) for v in values]
    assert got == want
