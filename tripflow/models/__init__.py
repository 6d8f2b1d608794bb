"""Model training, persistence, inference and evaluation.

Linear models are fitted from sufficient statistics. One Spark aggregation reduces the rows to cross products per
*cell*, a combination of categorical values (`cells`). These statistics are additive, so the same pass supports global,
per-group, rolling-window and streaming fits; only the resulting small system of equations is solved with NumPy
(`solvers`, and `normal_equations` for ridge and Huber regression).
"""
