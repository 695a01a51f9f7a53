"""Day-ahead forecasting of daily demand."""
