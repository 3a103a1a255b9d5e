"""Used-car listing jobs: summary statistics, contingency tables and date parsing."""

from tabloom.jobs.cars.exploration import (
    registration_date_ages,
    used_cars_boxplots,
    used_cars_exploration,
    used_cars_price_mileage_grid,
    used_cars_quantiles_approx,
    used_cars_stock_by_age,
)
from tabloom.jobs.cars.tabulation import (
    used_cars_chi_square,
    used_cars_color_crosstab,
    used_cars_frequency_tables,
    used_cars_three_way_table,
)

__all__ = [
    "registration_date_ages",
    "used_cars_boxplots",
    "used_cars_chi_square",
    "used_cars_color_crosstab",
    "used_cars_exploration",
    "used_cars_frequency_tables",
    "used_cars_price_mileage_grid",
    "used_cars_quantiles_approx",
    "used_cars_stock_by_age",
    "used_cars_three_way_table",
]
