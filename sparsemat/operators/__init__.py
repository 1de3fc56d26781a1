"""Matrix operators: lazy DataFrame transformations over coordinate-form entries.

Operators take a list of grouping ``keys`` (for example ``["matrix_id"]`` or
``["left_id", "right_id"]``) so one Spark job processes every matrix or every
requested pair at once instead of looping on the driver.
"""
