"""Tests for the properties file that configures a dump run."""

import pytest

from gistmill.plans.settings import Settings, SettingsError

REQUIRED_PROPERTIES = (
    "input.dir=in\noutput.base.path=hdfs://host/out/\nspark.master=yarn\n"
)


def test_only_three_settings_are_required():
    settings = Settings.from_properties(REQUIRED_PROPERTIES)
    assert settings == Settings(
        "in", "hdfs://host/out/", "yarn", keep_body=True, newline_replacement=None
    )
    assert settings.output_paths == {}


def test_output_paths_resolve_against_base_path():
    settings = Settings.from_properties(
        f"{REQUIRED_PROPERTIES}output.vocabularyFileName=words\noutput.regularFileName=pages"
    )
    assert settings.output_paths == {
        "regular": "hdfs://host/out/pages",
        "vocabulary": "hdfs://host/out/words",
    }


@pytest.mark.parametrize(
    ("entry", "value"),
    [
        ("=\\u0020", " "),
        (" : a=b ", "a=b "),
        (" $1", "$1"),
        ("=\\\\n\\t", "\\n\t"),
        ("=one\\\r\n    two", "onetwo"),
        ("=\\ud835\\udc9c", "𝒜"),
        ("=", ""),
    ],
)
def test_parses_java_properties_syntax(entry, value):
    text = f"# keepBody=false\r\n  ! keepBody=false\n\noutput.newLineReplacement{entry}\r\n{REQUIRED_PROPERTIES}"
    assert Settings.from_properties(text) == Settings(
        "in", "hdfs://host/out/", "yarn", newline_replacement=value
    )


def test_settings_round_trip_through_file(spark, tmp_path):
    settings = Settings(
        "my dumps/*.bz2",
        "out",
        "local[2]",
        "pagés",
        newline_replacement=" \\n\n",
        keep_body=False,
    )
    path = tmp_path / "run.properties"
    path.write_text(settings.to_properties(), encoding="utf-8")
    assert Settings.load(str(path)) == Settings.load(path.as_uri()) == settings


def test_spark_options_are_parsed_but_not_serialized():
    settings = Settings.from_properties(
        f"{REQUIRED_PROPERTIES}spark.executor.memory=8g\nunknown=1"
    )
    assert settings.spark_options == {"spark.executor.memory": "8g"}
    assert "8g" not in settings.to_properties()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("input.dir=in", "output.base.path, spark.master"),
        (f"{REQUIRED_PROPERTIES}keepBody=maybe", "true or false"),
        (
            f"{REQUIRED_PROPERTIES}output.regularFileName=a\noutput.lemmatizedFileName=a",
            "same name",
        ),
        (f"{REQUIRED_PROPERTIES}lemmas.dictionary=a\nlemmas.model=b", "not both"),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_properties(text)
