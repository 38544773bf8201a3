"""Statistical models of complaints: regressions, a forecast, risk scores and segments."""
