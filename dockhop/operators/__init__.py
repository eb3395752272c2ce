"""DataFrame transformations used in the planning pipeline.

Per-window operators take ``keys``, the grouping columns that identify one planning problem. This
is ``window_start`` unless the caller groups by something else, such as a request.
"""
