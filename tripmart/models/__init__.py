"""Models trained on trip data: tariff, duration, tipping, demand forecasts and demand profiles."""
