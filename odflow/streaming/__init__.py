"""Structured Streaming jobs that update results incrementally as ping files arrive.

Pings arrive out of order and hours or days late, so no job drops late data. After each
micro-batch, the stored result matches the batch job's output over all pings so far. Each job keeps
its checkpoint and tables in one `store` folder and resumes from it on restart.
"""
