"""A synthetic 28-row shop dataset, small enough to compute every expected result by hand."""

ROWS = {
    "customers": [
        (1, "Ann Lee", "ann@example.com", "Oslo", "2023-01-15"),
        (2, " ANN LEE ", "ann@example.com", "oslo", "2023-01-20"),
        (3, "Bo Kim", None, "Oslo ", "2023-03-01"),
        (4, "Bo Kim", None, None, "2023-03-05"),
    ],
    "products": [
        (10, "Pen", "Office", 10.0),
        (11, "Ink", "office", 100.0),
        (12, "Mug", "Home", None),
        (13, "Cup", "Home", -5.0),
    ],
    "orders": [
        (100, 1, "2023-01-10", "Completed"),  # before signup, in the same month
        (101, 1, "2023-01-10", "Completed"),  # same day as order 100
        (102, 1, "2023-02-09", "Completed"),
        (103, 1, "2023-04-10", "Completed"),
        (
            104,
            1,
            "2023-08-01",
            "Completed",
        ),  # no order lines, seven months after signup
        (105, 3, "2023-02-20", "Completed"),  # in the month before signup
        (106, 2, "2023-03-03", "Cancelled"),  # the only order in March
        (107, 99, "2023-04-11", "Completed"),  # unknown customer id
        (108, 3, "2031-01-01", "Completed"),  # future order date
        (109, None, "2023-04-12", "Pending"),
    ],
    "lines": [
        (1, 100, 10, 2, 10.0),
        (
            2,
            100,
            11,
            -1,
            100.01,
        ),  # negative quantity, exactly one cent above list price
        (3, 101, 11, 1, 100.0),
        (4, 102, 10, 5, 12.0),  # overcharged
        (5, 103, 77, 1, 30.0),  # unknown product id
        (6, 105, 11, 1, 100.0),
        (7, 106, 12, 1, None),
        (8, 107, 10, 1, 10.0),
        (9, 108, 10, 11, 10.0),
        (10, 103, 13, 0, 0.0),
    ],
}
