"""Tests for the command-line interface. The salt and addresses are synthetic."""

import inspect

import pytest

from tests.samples import read_csv_rows, scored_row, hash_address, write_table
from txrisk import cli


def run(*args):
    return cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_required_parameters_are_exposed_as_options(name, capsys):
    with pytest.raises(SystemExit):
        run(name, "--help")
    usage = capsys.readouterr().out
    for parameter in cli.COMMANDS[name].parameters.values():
        if parameter.name != "spark" and parameter.default is inspect.Parameter.empty:
            assert "--" + parameter.name.replace("_", "-") in usage


def test_csv_to_wallet_timeline_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "salt").write_text("pepper\n")
    (tmp_path / "in.csv").write_text(
        "hash,from,to,gas,gas_price\nt1,0x1,0x2,9,1\nt2,0x3,0x4,1,1\n"
    )
    report_args = [
        "report",
        "--input-path",
        tmp_path / "in.csv",
        "--model-dir",
        tmp_path / "model",
    ]
    report_args += ["--output-dir", tmp_path / "out", "--salt-file", tmp_path / "salt"]
    assert run(*report_args) == 1
    assert "train one first" in capsys.readouterr().err
    with pytest.warns(RuntimeWarning):
        assert run(*report_args, "--fallback") == 0

    timeline_args = [
        "timeline",
        "--scored",
        tmp_path / "out" / "scored",
        "--wallet",
        hash_address("0x1", "pepper"),
    ]
    assert run(*timeline_args, "--save-result", tmp_path / "timeline") == 0
    assert [row["risk_score"] for row in read_csv_rows(tmp_path / "timeline")[1]] == [
        "100.0"
    ]


def test_stream_processes_available_data_and_exits(spark, tmp_path, capsys):
    write_table(
        tmp_path / "feed" / "0.parquet",
        "scored_archive",
        [scored_row("t", 0, "abc", None, 99.0)],
    )
    assert (
        run(
            "stream-watchlist",
            "--feed",
            tmp_path / "feed",
            "--folder",
            tmp_path / "out",
        )
        == 0
    )
    assert "abc" in capsys.readouterr().out


def test_commands_accept_upstream_command_outputs(
    spark, awkward_dir, model_dir, tmp_path, capsys
):
    (tmp_path / "salt").write_text("pepper")
    input_args = [
        "--input-path",
        f"{awkward_dir}/chain_transactions.parquet",
        "--salt-file",
        tmp_path / "salt",
    ]
    assert run("pseudonymize", *input_args, "--output-path", tmp_path / "ledger") == 0
    assert (
        run(
            "score",
            *input_args,
            "--model-dir",
            model_dir,
            "--output-path",
            tmp_path / "scored",
        )
        == 0
    )
    verdicts_path = f"{awkward_dir}/analyst_verdicts.parquet"
    commands = {
        "count_24h": ["velocity", "--transactions", tmp_path / "ledger"],
        "contribution": [
            "explain",
            "--features",
            tmp_path / "scored",
            "--model",
            model_dir,
            "--k",
            1,
        ],
        "top_overlap": [
            "compare",
            "--features",
            tmp_path / "scored",
            "--model",
            model_dir,
        ],
        "mean_shift": [
            "drift",
            "--features",
            tmp_path / "scored",
            "--scaler",
            model_dir,
        ],
        "alert_recall": [
            "sweep",
            "--scored",
            tmp_path / "scored",
            "--labels",
            verdicts_path,
        ],
    }
    for expected_column, command in commands.items():
        assert run(*command) == 0
        assert expected_column in capsys.readouterr().out


def test_hot_wallets_counts_duplicate_rows(spark, tmp_path):
    header = "transaction_hash,from_address_hashed,to_address_hashed,block_timestamp,value,gas,gas_price\n"
    (tmp_path / "ledger.csv").write_text(header + "t,aa,bb,2025-01-30,1,1,1\n" * 3)
    assert (
        run(
            "hot-wallets",
            "--transactions",
            tmp_path / "ledger.csv",
            "--save-result",
            tmp_path / "out",
        )
        == 0
    )
    assert all("3" in row.values() for row in read_csv_rows(tmp_path / "out")[1])
