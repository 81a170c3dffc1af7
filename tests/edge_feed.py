"""A nine-line listing feed with the edge cases the models must handle.

The rows are made up for the tests: padded ids, a relisting, a blank path
level, a broken currency sign, a junk rating, ragged review lists, commas in
review prose, a product without reviews and one without a category.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

from shelfline.schemas import FEED_COLUMNS, RAW_FEED_SCHEMA

EDGE_CSV = '''product_id,product_name,category,discounted_price,actual_price,discount_percentage,rating,rating_count,about_product,user_id,user_name,review_id,review_title,review_content,img_link,product_link
" A1 ","Cable, 1m",Tech|Cables|USB,₹399,"₹1,099",64%,4.2,"24,269",a,"u1,u2","Ann,Bo","r1,r2","T1,T2","fast, sturdy,ok",i,l
A1,Cable relisted,Home|Cables,₹349,"₹1,099",68%,4.3,"24,270",a,"u1,u2","Ann,Bo","r1,r2","T1,T2",only one,i,l
A2,"Hub 4"" wide",Tech||USB,â‚¹199.50,₹400,50%,|,,a,"u3,u4,u5",Cy,"r3,,r5","T3,T4,T5,T6","x,y, ",i,l
A3,Lamp,Home|USB,₹100,₹100,0%,3.9,7,a,,,,,,i,l
A4,Mouse,Tech,₹50,₹100,50%,4.0,10,a,u1,Ann,r6,T,good,i,l
A4,Mouse tie,Tech,₹60,₹100,40%,4.5,10,a,u6,Di,r7,T,,i,l
A5,Pad,Tech| Cables ,₹10,₹20,50%,4.1,1,a,u7,Ed,r1,T,ok,i,l
A6,Pen,Tech,₹15,₹20,25%,4.1,2,a,u8,Flo,r8,T,ok,i,l
A7,Loose,,₹5,₹10,50%,5,3,a,u9,Gil,r9,T,ok,i,l
'''

LANDED = dt.datetime(2026, 1, 2, 3, 4, 5)


def edge_rows() -> list[dict]:
    rows = []
    for i, rec in enumerate(csv.DictReader(io.StringIO(EDGE_CSV)), start=1):
        row = {"source_row_id": i, "feed_file": "inbound/feed_date=2026-01-01/edge.csv",
               "landed_at": LANDED}
        # An empty CSV field is a missing value, as the CSV reader gives it.
        row.update({c: (rec[c] if rec[c] != "" else None) for c in FEED_COLUMNS})
        rows.append(row)
    return rows


def edge_feed(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    rows = rows if rows is not None else edge_rows()
    names = RAW_FEED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in names) for r in rows], RAW_FEED_SCHEMA)
