"""Statistical models on the marts: rating risk, remark themes, account profiles and volume forecasts."""
