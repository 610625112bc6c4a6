from reelwright.plans.catalog import attach_genres_transliterated
from reelwright.plans.titles import title_match_keys, transliterate_titles
from tests.support import (
    collect_by_key,
    get_column,
    get_executed_plan,
    title,
    write_tables,
)

TRANSLITERATION_CASES = {
    "Plain ~ ASCII\n": "plain ~ ascii\n",
    "Straße, Þór & Œil": "strasse, thor & oeil",
    "Москва – “Río”…": 'moskva - "rio"...',
    "Щедрый Жук": "shchedryj zhuk",
    "Йод и\N{COMBINING BREVE}од": "jod jod",
    "Οδός": "odos",
    "ゴジラ コ\N{COMBINING KATAKANA-HIRAGANA VOICED SOUND MARK}": "gojira go",
    "Ουρανός Άγγελος": "ouranos angelos",
    "ロッキー シャツ きょう マッチ ファン ｶﾞｯｺｳ": "rokki shatsu kyou matchi fan gakkou",
    "नमस्ते दिलवाले": "namaste dilavale",
    "北京": "beijing",
    "서울": "seoul",
    "Ｗｉｄｅ ﬁlm’s 🎬": "wide film's ",
    "": "",
    None: None,
}


def test_transliterates_scripts_to_lowercase_ascii(spark, tmp_path):
    titles = [
        title(row_id, primary_title=name, original_title=name)
        for row_id, name in enumerate(TRANSLITERATION_CASES)
    ]
    rows = transliterate_titles(spark, write_tables(tmp_path, titles=titles)).collect()
    assert {row.primary_title: row.title_ascii for row in rows} == TRANSLITERATION_CASES
    assert {
        row.original_title: row.original_ascii for row in rows
    } == TRANSLITERATION_CASES


def test_transliteration_preserves_ascii_match_keys_and_converts_non_ascii(
    spark, sample_dir
):
    match_keys = get_column(
        collect_by_key(title_match_keys(spark, sample_dir)), "title_key"
    )
    ascii_titles = get_column(
        collect_by_key(transliterate_titles(spark, sample_dir)), "title_ascii"
    )
    assert all(
        ascii_titles[row_id] == key
        for row_id, key in match_keys.items()
        if key is None or key.isascii()
    )
    converted_titles = [
        ascii_titles[row_id]
        for row_id, key in match_keys.items()
        if key and not key.isascii()
    ]
    assert converted_titles and all(
        name.strip() and name.isascii() for name in converted_titles
    )


def test_transliteration_uses_single_scan_and_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(transliterate_titles(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Python" not in plan


def test_catalog_join_matches_across_scripts_and_apostrophe_variants(spark, tmp_path):
    title_year_pairs = [
        ("Москва", "1950"),
        ("Ann's Day", "1950"),
        ("Москва", "1951"),
        (None, "1950"),
        ("🎬", "1950"),
    ]
    titles = [
        title(row_id, primary_title=name, start_year=year)
        for row_id, (name, year) in enumerate(title_year_pairs)
    ]
    catalog_titles = ["MOSKVA", "Ann’s Day", "🎥"]
    entries = [
        {"entry_no": entry_no, "title": name, "release_year": 1950}
        for entry_no, name in enumerate(catalog_titles)
    ]
    joined_df = attach_genres_transliterated(
        spark, write_tables(tmp_path, titles=titles, film_catalog=entries)
    )
    assert get_column(collect_by_key(joined_df), "entry_no") == {
        0: 0,
        1: 1,
        2: None,
        3: None,
        4: None,
    }
