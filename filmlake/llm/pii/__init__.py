"""PII detection and redaction, using only SQL expressions on the executors.

Four strict patterns produce the *base* spans, which are always accepted. Looser patterns generate
additional *candidates*, which may overlap. Gradient-boosted trees score each candidate on its format and
context, and it is accepted if its calibrated probability meets the threshold for its kind.

``patterns`` builds the span matching and feature expressions, ``boosting`` and ``training`` fit the
model, ``examples`` generates the default training data and ``redaction`` applies the model.
"""
