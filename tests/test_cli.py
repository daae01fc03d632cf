from tripmart.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available_jobs()
    assert "driver_earnings_top10" in jobs and "refresh_all_layers" in jobs
    assert all(fn.__doc__ for fn in jobs.values())
    assert main(["--list"]) == 0
    assert "build_gold_marts" in capsys.readouterr().out
