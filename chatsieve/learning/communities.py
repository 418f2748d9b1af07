"""Community detection on the messaging graph, with intra- and inter-community moderation rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from chatsieve.functions import named_exprs
from chatsieve.operators.graph import detect_modularity_communities
from chatsieve.operators.joins import join_skewed
from chatsieve.sources.scratch import materialize


def messaging_communities(traffic: DataFrame) -> DataFrame:
    """Return each user in `aggregate_pair_traffic` output with their community and its moderation rates.

    Communities are detected from delivered messages and identified by their minimum user name. `inside`
    columns cover messages between members, and `outside` columns cover messages sent to other communities.
    Block rates are relative to all messages in that scope, and mask rates to the delivered ones.
    """
    traffic = materialize(traffic.drop("last_ts", "last_flagged_ts"), "traffic")
    members = materialize(_assign_communities(traffic), "members")
    community_traffic = join_skewed(
        traffic, members.toDF("author", "component"), ["author"]
    )
    community_traffic = join_skewed(
        community_traffic, members.toDF("recipient", "destination"), ["recipient"]
    )
    rates = community_traffic.groupBy("component").agg(
        *_rate_aggregates("inside", "component = destination"),
        *_rate_aggregates("outside", "component <> destination"),
    )
    communities = (
        members.groupBy("component")
        .agg(*named_exprs(community="min(user_name)", community_size="count(*)"))
        .join(rates, "component", "left")
        .fillna(0, ["n_inside", "n_outside"])
    )
    return join_skewed(members, communities, ["component"]).drop("component")


def _assign_communities(traffic: DataFrame) -> DataFrame:
    """Assign each user_name a `component`. Users with no delivered messages form singleton communities."""
    edges = traffic.filter("NOT blocked AND author <> recipient").selectExpr(
        "author AS a", "recipient AS b", "n_messages AS weight"
    )
    users = traffic.selectExpr("explode(array(author, recipient)) AS node").distinct()
    return users.join(detect_modularity_communities(edges), "node", "left").selectExpr(
        "node AS user_name", "coalesce(component, node) AS component"
    )


def _rate_aggregates(scope: str, condition: str) -> list[Column]:
    """Build the message count, block rate and mask rate aggregates for pairs matching `condition`."""
    total_sql = f"sum(if({condition}, n_messages, 0))"
    blocked_sql = f"sum(if({condition} AND blocked, n_messages, 0))"
    masked_sql = f"sum(if({condition} AND NOT blocked, n_flagged, 0))"
    return [
        expr(f"{total_sql} AS n_{scope}"),
        expr(f"try_divide({blocked_sql}, {total_sql}) AS {scope}_block_rate"),
        expr(
            f"try_divide({masked_sql}, {total_sql} - {blocked_sql}) AS {scope}_mask_rate"
        ),
    ]
