import pytest

from reelwright.operators import vocabulary
from reelwright.operators.scaling import FillAndScale
from reelwright.operators.vocabulary import TagVocabulary
from tests.support import collect_by_key


def create_int_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "x int")


def create_tags_df(spark, *tag_lists):
    return spark.createDataFrame(
        list(enumerate(tag_lists)), "row_id bigint, tags array<string>"
    )


@pytest.mark.parametrize(
    "values, fill",
    [([1, 2, 2], 1), ([-1, -2, -2], -1), ([2**31 - 1] * 3, 2**31 - 1), ([], None)],
)
def test_imputed_mean_is_truncated_toward_zero(spark, values, fill):
    model = FillAndScale(fills={"x": "mean"}).fit(create_int_df(spark, [*values, None]))
    assert model.transform(create_int_df(spark, [None])).first().x == fill


@pytest.mark.parametrize(
    "train, expected",
    [
        ([10, None, 20, 40], [-0.7071068, 0.0, 1.4142136]),
        ([7, 7, None], [0.0, 0.0, 0.0]),
        ([7], [0.0, 0.0, 0.0]),
        ([None], [None, 0.0, 0.0]),
    ],
)
def test_scaling_uses_post_imputation_statistics(spark, train, expected):
    model = FillAndScale(fills={"x": "min"}, scaled={"x": "z"}).fit(
        create_int_df(spark, train)
    )
    assert [
        row.z for row in model.transform(create_int_df(spark, [None, 20, 40])).collect()
    ] == pytest.approx(expected)


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_vocabulary_is_frozen_at_fit_time(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_TAGS", inline_limit)
    model = TagVocabulary(stopTags=["the"]).fit(
        create_tags_df(spark, ["b", "a", "b"], ["the", "b", "Z"])
    )
    assert sorted(model.table.collect()) == [("Z", 0, 1), ("a", 1, 1), ("b", 2, 2)]
    encoded_df = model.transform(
        create_tags_df(spark, ["b", "new", "Z", "b"], ["new"], [])
    )
    rows = collect_by_key(encoded_df)
    assert [rows[key].known_tags for key in range(3)] == [["Z", "b"], [], []]
    assert [rows[key].hot_indices for key in range(3)] == [[0, 2], [], []]
